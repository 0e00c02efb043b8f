-- uses: feature_outcomes
SELECT * FROM feature_outcomes ANTI JOIN feature_cache ON lookup_key = track_id
