"""Data quality queries: enrichment gaps, invalid records and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from earshot.dataset import Dataset
from earshot.operators import audits, plays
from earshot.operators.enrichment import select_by_track_id


def unmatched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and tracks with no match in the catalog cache, and list the first 20 such tracks."""
    data = Dataset(spark, data_dir)
    return audits.unmatched_report(data.plays, select_by_track_id(data.catalog))


def missing_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks missing a track, artist or album name, with their listening totals."""
    return audits.missing_names(Dataset(spark, data_dir).catalogued_totals)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per year that have catalog data, audio features and a genre."""
    data = Dataset(spark, data_dir)
    yearly_totals = data.genre_tally(plays.calendar_year())
    return audits.enrichment_coverage(yearly_totals, data.catalog, data.features)


def repeated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays that overlapping exports count more than once, and the time that they add."""
    return audits.repeated_plays(Dataset(spark, data_dir).plays)


def undated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the music records that loads quarantine for having an invalid timestamp."""
    return plays.invalid_timestamp_records(Dataset(spark, data_dir).history)
