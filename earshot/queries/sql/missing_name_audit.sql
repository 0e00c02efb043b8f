-- uses: catalog_plays
SELECT track_id, lookup_key IS NOT NULL AS in_catalog, track_name IS NULL AS no_track_name,
       artist_name IS NULL AS no_artist_name, album_name IS NULL AS no_album_name,
       count(*) AS play_count, sum(ms)::BIGINT AS ms_played
FROM catalog_plays
WHERE no_track_name OR no_artist_name OR no_album_name
GROUP BY ALL
