-- uses: dim_artist, flatten_track_payloads
SELECT *, false AS inserted FROM dim_artist
UNION ALL
SELECT artist_id, coalesce(first(artist_name ORDER BY reply_id), 'Unknown'), true
FROM flatten_track_payloads ANTI JOIN dim_artist USING (artist_id)
WHERE artist_id IS NOT NULL
GROUP BY artist_id
