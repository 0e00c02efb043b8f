-- uses: music_plays
-- Every pair of cuts is tried. One division of exact integers keeps equal fits equal.
WITH counts AS (
    SELECT listener_id, date_trunc('month', played_at) AS month, count(*) AS plays
    FROM music_plays GROUP BY ALL
), series AS (
    SELECT listener_id, month::DATE AS month, coalesce(plays, 0) AS n,
           row_number() OVER running AS place, sum(n) OVER running AS upto,
           count(*) OVER whole AS months, sum(n) OVER whole AS total
    FROM (
        SELECT listener_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM counts GROUP BY listener_id
    ) LEFT JOIN counts USING (listener_id, month)
    WINDOW whole AS (PARTITION BY listener_id), running AS (PARTITION BY listener_id ORDER BY month)
), cuts AS (
    SELECT listener_id, a.place AS n1, b.place - a.place AS n2, b.months - b.place AS n3,
           a.upto AS s1, b.upto - a.upto AS s2, b.total - b.upto AS s3
    FROM series a JOIN series b USING (listener_id)
    WHERE n2 > 0 AND n3 > 0
), best AS (
    SELECT DISTINCT ON (listener_id) * FROM cuts
    ORDER BY listener_id,
             (s1 * s1 * n2 * n3 + s2 * s2 * n1 * n3 + s3 * s3 * n1 * n2) / (n1 * n2 * n3) DESC, n1, n2
)
SELECT listener_id, coalesce(1 + (place > n1)::INT + (place > n1 + n2)::INT, place)::INT AS phase_no,
       min(month) AS first_month, max(month) AS last_month, sum(n)::BIGINT AS play_count,
       avg(n) AS mean_plays
FROM series LEFT JOIN best USING (listener_id)
GROUP BY ALL
