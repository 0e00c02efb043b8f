-- uses alone: run_enrichment as enrich_from_caches, shown_tracks
SELECT * FROM shown_tracks
