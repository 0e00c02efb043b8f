-- uses: artist_first_year
SELECT listener_id, calendar_year,
       sum(plays * is_new_artist_this_year::INT)::BIGINT AS new_artist_plays,
       sum(plays * (NOT is_new_artist_this_year)::INT)::BIGINT AS repeat_artist_plays,
       sum(plays)::BIGINT AS total_plays,
       new_artist_plays / total_plays AS new_artist_share,
       repeat_artist_plays / total_plays AS repeat_artist_share
FROM artist_first_year
GROUP BY listener_id, calendar_year
