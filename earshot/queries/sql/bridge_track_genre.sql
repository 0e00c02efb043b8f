-- uses: dim_genre
SELECT track_id, genre_id FROM track_final_genre JOIN dim_genre ON genre_name = genre
