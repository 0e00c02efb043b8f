-- uses: catalog_plays
SELECT listener_id, artist_id, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       first(track_id ORDER BY played_at, track_id) AS first_track_id, count(*) AS play_count
FROM catalog_plays
WHERE artist_id IS NOT NULL
GROUP BY ALL
