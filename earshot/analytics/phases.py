"""Change point detection on a listener's monthly play counts."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lit,
    make_date,
    month,
    pandas_udf,
    sequence,
    size,
    sort_array,
    struct,
    year,
)

from earshot.analytics import LISTENER_KEYS
from earshot.operators.plays import aggregate_plays
from earshot.session import register_pickle_by_value


def best_bounds(months: np.ndarray, counts: np.ndarray) -> list[int]:
    """Return the start month of each phase, followed by the exclusive end of the last phase.

    ``months`` holds the ascending indices of months with plays. Minimizing squared error around
    the phase means is equivalent to maximizing the sum of total^2 / length. That sum is strictly
    convex as a split point moves through inactive months, so only splits adjacent to an active
    month are evaluated. Candidates are shortlisted in floating point, then compared as exact
    fractions; ties resolve to the earliest split.
    """
    start, end = int(months[0]), int(months[-1]) + 1
    if end - start <= 3:
        return list(range(start, end + 1))
    splits = np.union1d(months, months + 1)[1:-1]
    prefix_sums = np.cumsum(counts)[np.searchsorted(months, splits) - 1]
    pairs = np.array(np.triu_indices(len(splits), 1))
    totals = np.diff(prefix_sums[pairs], axis=0, prepend=0, append=counts.sum())
    lengths = np.diff(splits[pairs], axis=0, prepend=start, append=end)
    scores = (totals.astype(float) ** 2 / lengths).sum(axis=0)

    def exact_score(idx: int) -> Fraction:
        return sum(
            Fraction(int(t) ** 2, int(n))
            for t, n in zip(totals[:, idx], lengths[:, idx])
        )

    best_idx = max(
        np.flatnonzero(scores >= scores.max() * (1 - 1e-12)), key=exact_score
    )
    return [start, *splits[pairs[:, best_idx]].tolist(), end]


def _find_bounds_per_series(months: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series(map(best_bounds, months, counts), dtype=object)


def segment_listening_phases(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Segment each listener's monthly play counts into the three best-fitting phases.

    Inactive months count as 0, and a span of fewer than three months yields one phase per month.
    Each collected series has one entry per active month, so its size is independent of play volume.
    """
    month_index = year("played_at") * 12 + month("played_at") - 1
    series = (
        aggregate_plays(plays, *by, month_index.alias("month"))
        .groupBy(*by)
        .agg(sort_array(collect_list(struct("month", "play_count"))).alias("series"))
        .where(size("series") > 0)
    )
    bounds_udf = pandas_udf(_find_bounds_per_series, "array<int>")
    start = element_at("bounds", col("phase_no"))
    end = get("bounds", col("phase_no"))
    phase_months = F.filter(
        "series", lambda entry: (entry["month"] >= start) & (entry["month"] < end)
    )
    total = aggregate(
        phase_months["play_count"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    year_zero = make_date(lit(0), lit(1), lit(1))
    return (
        series.withColumn("bounds", bounds_udf("series.month", "series.play_count"))
        .withColumn("phase_no", explode(sequence(lit(1), size("bounds") - 1)))
        .select(
            *by,
            "phase_no",
            add_months(year_zero, start).alias("first_month"),
            add_months(year_zero, end - 1).alias("last_month"),
            total.alias("play_count"),
            (total / (end - start)).alias("mean_plays"),
        )
    )


register_pickle_by_value(__name__)
