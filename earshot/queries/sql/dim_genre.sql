-- uses: track_final_genre, artist_primary_genre
SELECT (row_number() OVER (ORDER BY genre))::INT AS genre_id, genre AS genre_name
FROM (SELECT genre FROM track_final_genre UNION SELECT genre FROM artist_primary_genre)
