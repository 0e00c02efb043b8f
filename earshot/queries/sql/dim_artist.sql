-- uses: catalog_plays
SELECT artist_id, coalesce(first(artist_name ORDER BY file_id, file_pos), 'Unknown') AS artist_name
FROM catalog_plays
WHERE artist_id IS NOT NULL
GROUP BY artist_id
