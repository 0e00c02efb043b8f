-- uses: unique_tracks
SELECT 'catalog' AS service, track_id AS lookup_key FROM unique_tracks
UNION SELECT 'features', track_id FROM unique_tracks
UNION SELECT 'tags', lower(artist_name || '||' || track_name) FROM unique_tracks
      WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
