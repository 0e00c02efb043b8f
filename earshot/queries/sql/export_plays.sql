-- uses: export_records
SELECT file_id, file_pos, listener_id, string_split(track_uri, ':')[-1] AS track_id,
       try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS played_at, ms_played
FROM export_records
WHERE track_uri <> ''
  AND played_at IS NOT NULL
  AND regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
