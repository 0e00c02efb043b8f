-- uses: pending_keys
-- DuckDB's edit distance counts bytes, so each pair is first respelled in one-byte characters.
WITH parts AS (
    SELECT lookup_key, cached,
           trim(split_part(lookup_key, '||', 1), ' ') AS artist,
           trim(substr(lookup_key, strpos(lookup_key, '||') + 2), ' ') AS title
    FROM (
        SELECT lookup_key, false AS cached FROM pending_keys
        WHERE service = 'tags' AND cache_state = 'absent'
        UNION ALL
        SELECT lookup_key, true FROM tag_cache WHERE contains(lookup_key, '||')
    )
), pairs AS (
    SELECT m.lookup_key, c.lookup_key AS matched_key, m.title AS one, c.title AS other,
           array_to_string(list_distinct(string_split(one || other || ' ', '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, length(letters) + 1)], '') AS bytes
    FROM parts m LEFT JOIN parts c ON c.cached AND c.artist = m.artist
    WHERE NOT m.cached
)
SELECT DISTINCT ON (lookup_key) lookup_key, matched_key,
       1 - levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))
           / greatest(length(one), length(other), 1) AS match_score
FROM pairs
ORDER BY lookup_key, match_score DESC, matched_key
