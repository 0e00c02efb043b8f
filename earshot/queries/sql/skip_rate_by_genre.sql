-- uses: genre_plays
SELECT genre AS genre_name, count(*) AS play_count, count(*) FILTER (is_skip) AS skips,
       avg(is_skip::INT) AS skip_rate
FROM genre_plays
GROUP BY ALL
