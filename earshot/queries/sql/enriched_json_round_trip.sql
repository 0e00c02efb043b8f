-- uses: enrich_from_caches
SELECT * FROM enrich_from_caches
