"""Predict whether a play will be skipped, using only features available when it starts."""

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    floor,
    lit,
    struct,
    to_date,
    to_json,
)

from earshot.learning.effects import EffectsModel
from earshot.operators.joins import find_hot_keys, salted_join
from earshot.operators.plays import is_skip, aggregate_plays
from earshot.schemas import INPUT_ORDER
from earshot.session import run_concurrently
from earshot.sources.scratch import Scratch
from earshot.sources.store import Transaction, TableStore

logger = logging.getLogger(__name__)

SCORED_PLAYS = "scored_plays"

# Prior weight for each level of the model. For scale, one play has a weight of at most 0.25.
_SHRINKAGE = {"situation": 2.0, "listener_id": 3.0, "track_id": 6.0}
_CONTEXT_COLUMNS = ("reason_start", "shuffled", "offline")
_PROBABILITY_BINS = 2000


def _with_play_context(plays: DataFrame) -> DataFrame:
    return plays.withColumn("situation", to_json(struct(*_CONTEXT_COLUMNS)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logistic_loss(log_odds: Column) -> tuple[Column, Column]:
    probability = _sigmoid(log_odds)
    play_count = col("play_count")
    return col("skips") - play_count * probability, play_count * probability * (
        1 - probability
    )


def score_plays(
    plays: DataFrame, model: EffectsModel, play_key: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Add ``skip_probability``, which depends only on listener, track and how the play started."""
    with_context = _with_play_context(plays)

    def join_effects(
        df: DataFrame, effects: DataFrame, level: str, how: str
    ) -> DataFrame:
        hot_keys = find_hot_keys(with_context, level)
        return salted_join(df, effects, level, how, spread_by=play_key, hot=hot_keys)

    scored = model.score(with_context, join_effects)
    return scored.select(
        *plays.columns, _sigmoid(col("log_odds")).alias("skip_probability")
    )


def _evaluate_predictions(scored: DataFrame) -> dict:
    """Compute calibration totals and estimate ROC AUC from binned probabilities."""
    bins = scored.groupBy(floor(col("skip_probability") * _PROBABILITY_BINS)).agg(
        count_if("was_skipped"),
        count_if(~col("was_skipped")),
        F.sum("skip_probability"),
    )
    skips = non_skips = expected = concordant_pairs = 0
    for _, bin_skips, bin_non_skips, bin_expected in sorted(bins.collect()):
        concordant_pairs += bin_skips * (non_skips + bin_non_skips / 2)
        skips = skips + bin_skips
        non_skips = non_skips + bin_non_skips
        expected = expected + bin_expected
    return {
        "plays": skips + non_skips,
        "skips": skips,
        "expected_skips": expected,
        "estimated_roc_area": (
            concordant_pairs / (skips * non_skips) if skips and non_skips else None
        ),
    }


def _fit_skip_model(
    plays: DataFrame, txn: Transaction, scratch: Scratch
) -> EffectsModel:
    aggregated, metrics = scratch.keep_measured(
        aggregate_plays(_with_play_context(plays), *_SHRINKAGE).drop("ms_played"),
        odds=(F.sum("skips") + 1) / (F.sum(col("play_count") - col("skips")) + 1),
    )
    intercepts = {"log_odds": math.log(metrics["odds"] or 1)}
    return EffectsModel.fit(
        aggregated, intercepts, {"log_odds": _logistic_loss}, _SHRINKAGE, txn
    )


def predict_skips(plays: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Train a logistic model on plays before ``cutoff`` and score the plays on or after it.

    The model, scored plays and evaluation metrics are published in one transaction.
    """
    is_train = to_date("played_at") < lit(cutoff)
    holdout = plays.filter(~is_train).select(
        *INPUT_ORDER,
        "listener_id",
        "track_id",
        *_CONTEXT_COLUMNS,
        is_skip().alias("was_skipped")
    )
    with Scratch(store.spark) as scratch, store.change() as txn:
        model, materialised_holdout = run_concurrently(
            store.spark,
            [
                lambda: _fit_skip_model(plays.filter(is_train), txn, scratch),
                lambda: scratch.keep(holdout),
            ],
        )
        scored = score_plays(materialised_holdout, model)
        txn.replace(
            SCORED_PLAYS, scored.select(*INPUT_ORDER, "was_skipped", "skip_probability")
        )
        txn.notes["quality"] = _evaluate_predictions(txn.read(SCORED_PLAYS))
    logger.info("Skip prediction: %s", txn.notes["quality"])
    return txn.read(SCORED_PLAYS)
