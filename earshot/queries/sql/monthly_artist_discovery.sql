-- uses: catalog_plays
SELECT listener_id, period, count(DISTINCT artist_id) AS artists,
       count(DISTINCT artist_id) FILTER (is_new) AS new_artists, count(*) AS total_plays,
       count(*) FILTER (is_new) AS new_artist_plays, avg(is_new::INT) AS new_artist_share
FROM (
    SELECT listener_id, artist_id, date_trunc('month', played_at)::DATE AS period,
           period = min(period) OVER (PARTITION BY listener_id, artist_id) AS is_new
    FROM catalog_plays
    WHERE artist_id IS NOT NULL
)
GROUP BY ALL
