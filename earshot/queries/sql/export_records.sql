SELECT file_id, file_pos, listener_id,
       item ->> 'ts' AS ts,
       item ->> 'platform' AS platform,
       try_cast(item ->> 'ms_played' AS BIGINT) AS ms_played,
       item ->> 'conn_country' AS conn_country,
       item ->> 'master_metadata_track_name' AS master_metadata_track_name,
       item ->> 'master_metadata_album_artist_name' AS master_metadata_album_artist_name,
       item ->> 'master_metadata_album_album_name' AS master_metadata_album_album_name,
       item ->> 'track_uri' AS track_uri,
       item ->> 'reason_start' AS reason_start,
       item ->> 'reason_end' AS reason_end,
       try_cast(item ->> 'shuffle' AS BOOLEAN) AS shuffle,
       try_cast(item ->> 'skipped' AS BOOLEAN) AS skipped,
       try_cast(item ->> 'offline' AS BOOLEAN) AS offline,
       try_cast(item ->> 'incognito_mode' AS BOOLEAN) AS incognito_mode,
       item ->> 'episode_name' AS episode_name,
       item ->> 'episode_uri' AS episode_uri
FROM (
    SELECT file_id, listener_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS file_pos
    FROM (
        SELECT *, json_extract(try_cast(file_text AS JSON), '$[*]') AS items FROM export_files
    )
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
)
