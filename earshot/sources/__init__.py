"""Readers and writers: export files, cache files, CSV and JSON, stored tables and databases."""
