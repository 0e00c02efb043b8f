-- uses: unique_tracks
SELECT *
FROM (
    SELECT track_id,
           track_id NOT IN (SELECT lookup_key FROM catalog_cache) AS needs_catalog,
           track_id NOT IN (SELECT lookup_key FROM feature_cache) AS needs_features
    FROM unique_tracks
)
WHERE needs_catalog OR needs_features
