WITH RECURSIVE credits AS (
    SELECT * FROM (SELECT lookup_key, unnest(all_artist_ids) AS artist_id FROM catalog_cache)
    WHERE artist_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.artist_id AS one, b.artist_id AS other
    FROM credits a JOIN credits b USING (lookup_key)
), reached AS (
    SELECT one AS artist_id, other AS one FROM links
    UNION
    SELECT artist_id, other FROM reached JOIN links USING (one)
)
SELECT artist_id, (SELECT count(*) - 1 FROM links WHERE links.one = artist_id) AS collaborators,
       min(one) AS group_id, count(*) AS group_size
FROM reached
GROUP BY artist_id
