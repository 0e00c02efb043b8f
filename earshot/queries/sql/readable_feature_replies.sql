SELECT reply_id, requested_ids,
       CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                           ELSE json_extract(doc, '$.content[*]') END AS items
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM feature_replies WHERE http_status = 200)
WHERE json_type(doc) IN ('ARRAY', 'OBJECT')
