-- uses: genre_plays
SELECT genre, count(DISTINCT track_id) AS tracks, genre_bucket FROM genre_plays GROUP BY ALL
