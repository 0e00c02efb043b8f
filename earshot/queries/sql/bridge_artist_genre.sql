-- uses: dim_genre
SELECT artist_id, genre_id FROM artist_primary_genre JOIN dim_genre ON genre_name = genre
