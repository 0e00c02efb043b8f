"""Earshot: enrich, model and analyse music listening histories on Spark."""

__version__ = "0.1.0"
