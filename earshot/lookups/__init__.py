"""Resumable lookups of catalog data, audio features and tags, and the caches they populate."""
