-- uses: records
SELECT *,
       string_split(track_uri, ':')[-1] AS track_id,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                       || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS played_at
FROM records
WHERE track_uri <> ''
