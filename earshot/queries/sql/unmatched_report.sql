-- uses: catalog_plays
WITH firsts AS (
    SELECT track_id, file_id, file_pos FROM catalog_plays WHERE lookup_key IS NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_id, file_pos) = 1
)
SELECT count(*) AS total_plays,
       count(*) - count(lookup_key) AS unmatched_plays,
       (SELECT count(*) FROM firsts) AS unmatched_tracks,
       (SELECT coalesce(list(track_id ORDER BY file_id, file_pos)[1:20], []) FROM firsts)
           AS first_track_ids
FROM catalog_plays
