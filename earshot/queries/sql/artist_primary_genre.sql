-- uses: best_genres
SELECT entity_id AS artist_id, genre, candidates FROM best_genres WHERE tag_level = 'artist'
