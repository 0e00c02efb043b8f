-- uses: catalog_plays
SELECT listener_id, artist_id, calendar_year, count(*) AS plays,
       min(calendar_year) OVER (PARTITION BY listener_id, artist_id) AS first_year_heard,
       calendar_year = first_year_heard AS is_new_artist_this_year
FROM catalog_plays
WHERE artist_id IS NOT NULL
GROUP BY listener_id, artist_id, calendar_year
