-- uses: bucket_share
SELECT listener_id, calendar_year,
       (row_number() OVER (PARTITION BY listener_id, calendar_year
                           ORDER BY play_count DESC, genre_bucket))::INT AS bucket_rank,
       genre_bucket, play_count, pct
FROM bucket_share
QUALIFY bucket_rank <= 10
