-- uses: bucket_share
WITH totals AS (
    SELECT listener_id, calendar_year, sum(play_count) AS total FROM bucket_share GROUP BY ALL
), changes AS (
    SELECT listener_id, calendar_year, genre_bucket, now.pct AS pct_now, before.pct AS pct_before,
           coalesce(now.play_count, 0) * earlier.total
               - coalesce(before.play_count, 0) * totals.total AS gain
    FROM bucket_share now
    FULL JOIN (SELECT * REPLACE (calendar_year + 1 AS calendar_year) FROM bucket_share) before
        USING (listener_id, calendar_year, genre_bucket)
    JOIN totals USING (listener_id, calendar_year)
    JOIN (SELECT * REPLACE (calendar_year + 1 AS calendar_year) FROM totals) earlier
        USING (listener_id, calendar_year)
)
SELECT listener_id, calendar_year,
       sum(abs(coalesce(pct_now, 0) - coalesce(pct_before, 0))) / 2 AS shift_pct,
       first(genre_bucket ORDER BY gain DESC, genre_bucket) AS rising_bucket,
       count(*) - count(pct_before) AS new_buckets, count(*) - count(pct_now) AS dropped_buckets
FROM changes
GROUP BY ALL
