"""Staging tables for operators that make multiple passes over a corpus."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spendtrail.session import session_settings
from spendtrail.storage import TemporaryFolder
from spendtrail.workspace import (
    save_table,
    materialize_to_parquet,
    get_checkpoint_dir,
    make_unique_name,
)

# Shuffle files are safe to delete once a step's output is in shared storage, because retries no longer need them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Staging:
    """Context manager that writes intermediate tables to the shared checkpoint directory and deletes them on exit.

    Losing an executor then recomputes only part of one step, and only one step's shuffle files are on disk at a time.
    Materializing an aggregate before a join also lets adaptive query execution (AQE) split the join's skewed keys,
    which it cannot do otherwise.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark), label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def step(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` to a table that is deleted when the `with` block exits."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return save_table(df, f"{self._folder.path}/{make_unique_name('step')}")

    def result(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` to a table that persists until the application ends."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize_to_parquet(df, self._label)
