-- uses: catalog_plays
SELECT album_id, coalesce(album_name, 'Unknown') AS album_name,
       CASE WHEN regexp_full_match(album_release_date[1:4], '[0-9]+')
            THEN album_release_date[1:4]::INT END AS album_release_year,
       album_type, album_total_tracks
FROM catalog_plays
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY file_id, file_pos) = 1
