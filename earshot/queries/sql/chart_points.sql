-- uses: monthly_listening, weekday_hour_minutes, top_genres_per_year, genre_entropy, artist_discovery, rolling_daily_plays
SELECT 'monthly' AS chart, strftime(period, '%Y-%m') AS x_label,
       unnest(['play_count', 'minutes_listened']) AS series,
       unnest([play_count, minutes_listened]) AS amount
FROM monthly_listening
UNION ALL
SELECT 'heatmap', weekday_name, strftime(make_timestamp(2000, 1, 1, hour, 0, 0), '%-I %p'), minutes
FROM weekday_hour_minutes
UNION ALL
SELECT 'top_genres', calendar_year::VARCHAR, genre_bucket, pct FROM top_genres_per_year
UNION ALL
SELECT 'entropy', calendar_year::VARCHAR, 'genre_entropy', e.genre_entropy FROM genre_entropy e
UNION ALL
SELECT 'discovery', calendar_year::VARCHAR, unnest(['new_artist_share', 'repeat_artist_share']),
       unnest([new_artist_share, repeat_artist_share])
FROM artist_discovery
UNION ALL
SELECT 'daily', play_date::VARCHAR, unnest(['track_count', 'rolling_30d']),
       unnest([track_count, rolling_30d])
FROM rolling_daily_plays
