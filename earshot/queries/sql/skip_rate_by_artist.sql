-- uses: dim_artist
SELECT artist_id, a.artist_name, count(*) AS play_count, count(*) FILTER (is_skip) AS skips,
       avg(is_skip::INT) AS skip_rate
FROM catalog_plays JOIN dim_artist a USING (artist_id)
GROUP BY ALL
