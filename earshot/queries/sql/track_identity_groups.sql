-- uses: music_plays
WITH RECURSIVE links AS (
    SELECT a.lookup_key AS one, b.lookup_key AS other
    FROM catalog_cache a JOIN catalog_cache b ON a.returned_id = b.lookup_key
    UNION
    SELECT a.lookup_key, b.lookup_key
    FROM catalog_cache a JOIN catalog_cache b ON a.lookup_key = b.returned_id
    UNION
    SELECT a.lookup_key, b.lookup_key FROM catalog_cache a JOIN catalog_cache b USING (returned_id)
    UNION
    SELECT a.lookup_key, b.lookup_key FROM catalog_cache a JOIN catalog_cache b USING (artist_id)
    WHERE lower(a.track_name) = lower(b.track_name) AND a.track_name <> ''
), reached AS (
    SELECT lookup_key AS track_id, lookup_key AS one FROM catalog_cache
    UNION
    SELECT track_id, other FROM reached JOIN links USING (one)
)
SELECT track_id, min(one) AS song_id, count(*) AS song_tracks,
       coalesce(sum(plays), 0)::BIGINT AS song_plays
FROM reached
LEFT JOIN (SELECT track_id AS one, count(*) AS plays FROM music_plays GROUP BY ALL) USING (one)
GROUP BY track_id
