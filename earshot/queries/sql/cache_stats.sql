-- uses: pending_keys
SELECT service,
       (SELECT count(*) FROM cached_keys k WHERE k.service = s.service AND NOT is_null) AS cache_found,
       (SELECT count(*) FROM cached_keys k WHERE k.service = s.service AND is_null) AS cache_null,
       needed, needed - pending AS cached, skipped_null, pending,
       (pending + batch_size - 1) // batch_size AS batches
FROM (
    SELECT *,
           (SELECT count(*) FROM needed_keys k WHERE k.service = v.service) AS needed,
           (SELECT count(*) FROM pending_keys k
            WHERE k.service = v.service AND cache_state = 'cached_null') AS skipped_null,
           (SELECT count(*) FROM pending_keys k
            WHERE k.service = v.service AND cache_state = 'absent') AS pending
    FROM (VALUES ('catalog', 1), ('features', 40), ('tags', 1)) v(service, batch_size)
) s
