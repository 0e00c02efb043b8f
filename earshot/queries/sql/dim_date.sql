-- uses: music_plays
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date,
       year(day)::INT AS calendar_year, month(day)::INT AS calendar_month,
       day(day)::INT AS calendar_day, monthname(day) AS month_name, dayname(day) AS weekday_name
FROM (
    SELECT unnest(generate_series(min(played_at)::DATE, max(played_at)::DATE, INTERVAL 1 DAY)) AS day
    FROM music_plays
)
