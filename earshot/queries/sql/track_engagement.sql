-- uses: catalog_plays
SELECT track_id, count(*) AS play_count, count(DISTINCT listener_id) AS listeners,
       count(*) FILTER (reason_end = 'trackdone') AS finished, count(*) FILTER (is_skip) AS skips,
       avg(least(greatest(ms_played / duration_ms, 0), 1))
           FILTER (ms_played IS NOT NULL AND duration_ms > 0) AS mean_completion
FROM catalog_plays
GROUP BY track_id
