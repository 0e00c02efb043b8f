"""Predefined queries and jobs over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame; see
:class:`earshot.dataset.Dataset` for the directory layout. The input directory is never modified.
Jobs write to a temporary store, so call :mod:`earshot.plans` or :mod:`earshot.streaming` directly
to persist their output.

The tests validate the queries against the reference SQL in :mod:`earshot.queries.stated`.
"""
