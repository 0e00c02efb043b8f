-- uses: mapped_genres
WITH unmapped AS (
    SELECT * FROM valid_tags ANTI JOIN mapped_genres USING (genre)
), ballots AS (
    SELECT DISTINCT tag_level, entity_id, genre_bucket FROM valid_tags JOIN mapped_genres USING (genre)
), winners AS (
    SELECT genre, genre_bucket, count(*) AS votes
    FROM unmapped JOIN ballots USING (tag_level, entity_id)
    GROUP BY genre, genre_bucket
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY votes DESC, genre_bucket) = 1
)
SELECT genre, count(*) AS entities, genre_bucket AS suggested_bucket, coalesce(votes, 0) AS votes
FROM unmapped LEFT JOIN winners USING (genre)
GROUP BY ALL
