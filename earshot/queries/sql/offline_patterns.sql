-- uses: catalog_plays
SELECT offline, hour(played_at)::INT AS play_hour, count(*) AS play_count,
       sum(ms) / 60000 AS minutes_listened, avg(is_skip::INT) AS skip_rate
FROM catalog_plays
GROUP BY ALL
