SELECT *,
       CASE WHEN trim(tag, ' ') = '' THEN 'blank'
            WHEN tag IN (SELECT lower(tag_name) FROM blocked_tags) THEN 'blocked'
            WHEN keywords = [] THEN 'no_keyword'
            ELSE 'valid' END AS verdict
FROM (
    SELECT tag, count(*) FILTER (of_track) AS track_uses, count(*) FILTER (NOT of_track) AS artist_uses,
           coalesce((SELECT list(keyword ORDER BY keyword) FROM genre_keywords
                     WHERE contains(tag, keyword)), []) AS keywords
    FROM (
        SELECT lower(unnest(track_tags)) AS tag, true AS of_track FROM tag_cache
        UNION ALL
        SELECT lower(unnest(artist_tags)), false FROM tag_cache
    )
    WHERE tag IS NOT NULL
    GROUP BY tag
)
