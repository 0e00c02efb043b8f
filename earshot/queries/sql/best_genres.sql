-- uses: valid_tags
SELECT tag_level, entity_id, first(genre ORDER BY length(genre), genre) AS genre,
       count(*) AS candidates
FROM valid_tags
GROUP BY tag_level, entity_id
