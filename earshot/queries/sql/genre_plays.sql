-- uses: catalog_plays, track_final_genre, mapped_genres
SELECT p.*, genre, genre_source, coalesce(genre_bucket, genre) AS genre_bucket
FROM catalog_plays p
JOIN track_final_genre USING (track_id)
LEFT JOIN mapped_genres USING (genre)
