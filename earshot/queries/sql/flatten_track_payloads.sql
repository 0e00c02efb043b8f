SELECT reply_id, lookup_key, doc IS NOT NULL AS usable,
       doc ->> 'id' AS returned_id,
       doc ->> 'name' AS track_name,
       (doc ->> 'duration_ms')::INT AS duration_ms,
       (doc ->> 'popularity')::INT AS popularity,
       (doc ->> 'explicit')::BOOLEAN AS explicit,
       (doc ->> 'track_number')::INT AS track_number,
       (doc ->> 'disc_number')::INT AS disc_number,
       doc ->> '$.artists[0].id' AS artist_id,
       doc ->> '$.artists[0].name' AS artist_name,
       [artist ->> 'id' FOR artist IN json_extract(doc, '$.artists[*]')] AS all_artist_ids,
       [artist ->> 'name' FOR artist IN json_extract(doc, '$.artists[*]')] AS all_artist_names,
       doc ->> '$.album.id' AS album_id,
       doc ->> '$.album.name' AS album_name,
       doc ->> '$.album.release_date' AS album_release_date,
       doc ->> '$.album.album_type' AS album_type,
       (doc ->> '$.album.total_tracks')::INT AS album_total_tracks
FROM (
    SELECT *, CASE WHEN list_has_all(json_keys(parsed), ['id', 'name']) THEN parsed END AS doc
    FROM (
        SELECT DISTINCT reply_id, lookup_key, try_cast(body AS JSON) AS parsed
        FROM catalog_replies
        WHERE http_status = 200
    )
)
