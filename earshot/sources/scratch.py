"""Temporary tables in the cluster's shared checkpoint directory.

Materializing an intermediate result there truncates its lineage, makes it resilient to executor
loss and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.sources.files import Folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


class Scratch:
    """A temporary directory for intermediate results.

    When used as a context manager, it is deleted at the end of the block. Otherwise it lasts until
    the application exits, so that lazily evaluated results can still read from it. With
    ``compact``, tables use zstd compression, which trades a little time for space.
    """

    def __init__(self, spark: SparkSession, *, compact: bool = False):
        self.spark = spark
        self._compression = "zstd" if compact else None
        self._folder = Folder(spark, _get_checkpoint_dir(spark)).claim(
            f"earshot-{uuid.uuid4().hex}"
        )
        self._folder.remove_at_exit()

    def __truediv__(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and return it as read back from storage."""
        path = self / uuid.uuid4().hex
        df.write.parquet(path, compression=self._compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like :meth:`keep`, but also collect named aggregate metrics during the write."""
        observed_df, observation = observe_metrics(df, **metrics)
        return self.keep(observed_df), observation.get


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to the DataFrame's next action, avoiding an extra pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_cols), observation


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage that lasts until the application exits."""
    return Scratch(df.sparkSession).keep(df)
