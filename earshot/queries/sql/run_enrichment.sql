-- uses: catalog_lookup_pass, feature_lookup_pass, tag_lookup_pass
WITH catalog_now AS (
    SELECT * FROM catalog_cache
    UNION ALL
    SELECT * EXCLUDE (outcome, attempts) FROM catalog_lookup_pass WHERE outcome = 'found'
), features_now AS (
    SELECT * FROM feature_cache
    UNION ALL
    SELECT track_id, struct_pack(*COLUMNS(* EXCLUDE (track_id, outcome, attempts)))
    FROM feature_lookup_pass WHERE outcome = 'found'
), tags_now AS (
    SELECT * FROM tag_cache
    UNION ALL
    SELECT * EXCLUDE (outcome) FROM tag_lookup_pass WHERE outcome = 'found'
)
SELECT u.track_id, u.track_uri,
       c.* EXCLUDE (lookup_key, returned_id, all_artist_ids)
           REPLACE (coalesce(c.all_artist_names, []) AS all_artist_names),
       unnest(f.features),
       coalesce(t.track_tags, []) AS track_tags,
       coalesce(t.artist_tags, []) AS artist_tags
FROM unique_tracks u
LEFT JOIN catalog_now c ON c.lookup_key = u.track_id
LEFT JOIN features_now f ON f.lookup_key = u.track_id
LEFT JOIN tags_now t ON t.lookup_key = lower(u.artist_name || '||' || u.track_name)
