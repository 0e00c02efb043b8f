-- uses: catalog_plays
SELECT listener_id, played_at::DATE AS play_date, count(*) AS play_count,
       sum(ms)::BIGINT AS ms_played, count(*) FILTER (is_skip) AS skips
FROM catalog_plays
GROUP BY ALL
