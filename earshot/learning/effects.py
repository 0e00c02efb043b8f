"""Additive models with one learned effect per listener, track, artist or other category.

The model size grows with the data, so it is stored as tables and applied with joins rather than
held as a coefficient vector on one machine. Levels are fitted sequentially: each category takes one
Newton step on the residuals of the earlier levels, shrunk toward 0 when it has little data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from earshot.operators.joins import splittable_join
from earshot.sources.store import Transaction, Snapshot

# Maps a row's current score to its residual and weight (the negative gradient and the Hessian).
LossFn = Callable[[Column], tuple[Column, Column]]
JoinFn = Callable[[DataFrame, DataFrame, str, str], DataFrame]


@dataclass
class EffectsModel:
    """An intercept (``base``) for each score, and a table of per-category effects per level."""

    base: Mapping[str, float]
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        base: Mapping[str, float],
        losses: Mapping[str, LossFn],
        shrinkage: Mapping[str, float],
        txn: Transaction,
    ) -> "EffectsModel":
        """Fit and store the effects for each level in ``shrinkage``, in order."""
        model = cls(base)
        for level, prior_weight in shrinkage.items():
            effect_cols = []
            for score, loss in losses.items():
                residual, weight = loss(col(score))
                newton_step = F.sum(residual) / (F.sum(weight) + prior_weight)
                effect_cols.append(newton_step.alias(f"on_{score}"))
            scored = model.score(train_df).filter(col(level).isNotNull())
            txn.replace(f"effects_of_{level}", scored.groupBy(level).agg(*effect_cols))
            model.effects[level] = txn.read(f"effects_of_{level}")
        txn.notes["model"] = {"base": base, "levels": list(shrinkage)}
        return model

    @classmethod
    def load(cls, snapshot: Snapshot) -> "EffectsModel":
        metadata = snapshot.notes["model"]
        effects = {
            level: snapshot.read(f"effects_of_{level}") for level in metadata["levels"]
        }
        return cls(metadata["base"], effects)

    def score(self, df: DataFrame, join: JoinFn = splittable_join) -> DataFrame:
        """Add a column per score. A null or unseen category has no effect."""
        scored = df.withColumns(
            {score: lit(value) for score, value in self.base.items()}
        )
        for level, effects in self.effects.items():
            updates = {s: col(s) + coalesce(f"on_{s}", lit(0.0)) for s in self.base}
            scored = (
                join(scored, effects, level, "left")
                .withColumns(updates)
                .select(scored.columns)
            )
        return scored
