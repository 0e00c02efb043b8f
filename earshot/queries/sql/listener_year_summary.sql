-- uses: genre_plays
WITH totals AS (
    SELECT listener_id, calendar_year, count(*) AS play_count, sum(ms)::BIGINT AS ms_played,
           count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
           count(DISTINCT played_at::DATE) AS active_days,
           list_max([length(run) FOR run IN
                     string_split(bitstring_agg(dayofyear(played_at), 1, 366)::VARCHAR, '0')])
               AS longest_streak
    FROM genre_plays
    GROUP BY listener_id, calendar_year
), top_artists AS (
    SELECT DISTINCT ON (listener_id, calendar_year) listener_id, calendar_year, artist_id
    FROM genre_plays WHERE artist_id IS NOT NULL
    GROUP BY listener_id, calendar_year, artist_id
    ORDER BY listener_id, calendar_year, sum(ms) DESC, artist_id
), top_genres AS (
    SELECT DISTINCT ON (listener_id, calendar_year) listener_id, calendar_year, genre
    FROM genre_plays WHERE genre <> 'unknown'
    GROUP BY listener_id, calendar_year, genre
    ORDER BY listener_id, calendar_year, count(*) DESC, genre
)
SELECT totals.*, artist_id AS top_artist_id, genre AS top_genre
FROM totals
LEFT JOIN top_artists USING (listener_id, calendar_year)
LEFT JOIN top_genres USING (listener_id, calendar_year)
