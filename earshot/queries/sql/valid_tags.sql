-- uses: played_tracks
SELECT DISTINCT tag_level, entity_id, trim(lower(tag), ' ') AS genre
FROM (
    SELECT 'track' AS tag_level, track_id AS entity_id, unnest(track_tags) AS tag FROM played_tracks
    UNION ALL
    SELECT 'artist', artist_id, unnest(artist_tags) FROM played_tracks WHERE artist_id IS NOT NULL
)
WHERE trim(tag, ' ') <> ''
  AND EXISTS (SELECT 1 FROM genre_keywords WHERE contains(lower(tag), keyword))
  AND lower(tag) NOT IN (SELECT lower(tag_name) FROM blocked_tags)
