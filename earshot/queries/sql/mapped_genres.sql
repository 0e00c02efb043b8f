-- uses: valid_tags
SELECT DISTINCT v.genre, genre_bucket
FROM valid_tags v
JOIN genre_buckets b ON b.genre = regexp_replace(v.genre, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
