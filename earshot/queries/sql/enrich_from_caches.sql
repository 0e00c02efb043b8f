-- uses: unique_tracks
SELECT u.track_id, u.track_uri,
       c.* EXCLUDE (lookup_key, returned_id, all_artist_ids)
           REPLACE (coalesce(c.all_artist_names, []) AS all_artist_names),
       unnest(f.features),
       coalesce(t.track_tags, []) AS track_tags,
       coalesce(t.artist_tags, []) AS artist_tags
FROM unique_tracks u
LEFT JOIN catalog_cache c ON c.lookup_key = u.track_id
LEFT JOIN feature_cache f ON f.lookup_key = u.track_id
LEFT JOIN tag_cache t ON t.lookup_key = lower(u.artist_name || '||' || u.track_name)
