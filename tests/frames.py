"""Helpers for building small test inputs and inspecting output files, query plans and task metrics."""

import io
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spendtrail.workspace import create_local_dataframe, make_unique_name

AS_OF = date(2024, 7, 1)
SALES_SCHEMA = (
    "email string, order_id string, order_date string, quantity string, price string"
)


def make_sales_lines(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a sales lines DataFrame from (email, order_id, order_date, quantity, price) tuples of strings."""
    return create_local_dataframe(spark, rows, SALES_SCHEMA)


def read_data_files(folder: Path | str) -> dict[Path, bytes]:
    """Return the contents of all non-hidden files under `folder`, keyed and sorted by path."""
    paths = sorted(Path(folder).rglob("[!._]*"))
    return {path: path.read_bytes() for path in paths if path.is_file()}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of `df` as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def track_input_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with the input row count of each task run in the block."""
    return task_figures(spark, lambda metrics: metrics.inputMetrics().recordsRead())


def track_shuffle_read_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with the shuffle read row count of each task run in the block."""
    return task_figures(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


def track_output_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with the output row count of each task run in the block."""
    return task_figures(spark, lambda metrics: metrics.outputMetrics().recordsWritten())


@contextmanager
def task_figures(spark: SparkSession, figure: Callable) -> Iterator[list]:
    """Yield a list that is populated on exit by applying `figure` to the metrics of each task run in the block."""
    sc = spark.sparkContext
    job_group = make_unique_name("measured")
    metric_values = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield metric_values
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        task_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        metric_values += [
            figure(metrics.get()) for metrics in task_metrics if metrics.isDefined()
        ]
