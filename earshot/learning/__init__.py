"""Similarity search and models trained on audio features, tags and listening history."""
