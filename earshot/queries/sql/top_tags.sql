SELECT reply_id, tag_level,
       coalesce(names[1:CASE tag_level WHEN 'artist' THEN 10 ELSE 5 END], []) AS top_tags
FROM (
    SELECT DISTINCT reply_id, CASE WHEN track_name IS NULL THEN 'artist' ELSE 'track' END AS tag_level
    FROM tag_replies
    WHERE error_text IS NULL
)
LEFT JOIN (
    SELECT reply_id, list(lower(tag.name) ORDER BY try_cast(tag.weight AS INT) DESC, place) AS names
    FROM (
        SELECT DISTINCT reply_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
        FROM tag_replies
    )
    WHERE tag.name IS NOT NULL
      AND regexp_full_match(tag.weight, '[0-9]{1,9}')
      AND try_cast(tag.weight AS INT) >= 10
    GROUP BY reply_id
) USING (reply_id)
