"""Exact row numbers, running totals and quantile tiers over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.session import get_shuffle_partitions
from spendtrail.workspace import checkpoint_dataframe


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of `value` up to the current row, or up to the previous row if not `inclusive`.

    `merge` must give the same result when applied to its own partial results, as `sum`, `min` and `max` do.
    """

    merge: Callable[[str], Column]
    value: Column
    inclusive: bool = True


def row_number() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within a group."""
    return RunningAggregate(F.sum, F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates`, like a window over `group_by` and `order_by`, but letting a group span several tasks.

    Rows are range-partitioned evenly, regardless of group sizes. Each partition runs its own window, seeded with an
    offset from the preceding partitions. Group keys must not be null, and `order_by` should break all ties, since
    rows with equal sort keys cannot be split across partitions.
    """
    # Range boundaries are sampled, so checkpoint to fix them before the partitions are read twice.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    offsets = _compute_partition_offsets(partitioned, group_by, aggregates).withColumn(
        "_own", F.lit(False)
    )
    seeded = partitioned.withColumn("_own", F.lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )

    partition_window = Window.partitionBy("_slice", *group_by).orderBy(
        "_own", *order_by
    )
    running_cols = {
        name: agg.merge(name).over(
            partition_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
        )
        for name, agg in aggregates.items()
    }
    # Repartition by ID, because hash partitioning would give some tasks several ranges and others none.
    repartitioned = seeded.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned.withColumns(running_cols).filter("_own").drop("_slice", "_own")


def _compute_partition_offsets(
    partitioned: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each partition's starting aggregate values from the preceding partitions.

    Only a partition's last group can continue into the next, so the intermediate results have one row per partition.
    """
    if group_by:
        last_groups = (
            partitioned.groupBy("_slice")
            .agg(F.max(F.struct(*group_by)).alias("last"))
            .select("_slice", "last.*")
        )
        partitioned = partitioned.join(
            F.broadcast(last_groups), ["_slice", *group_by], "left_semi"
        )
    agg_cols = (agg.merge(name).alias(name) for name, agg in aggregates.items())
    last_group_totals = partitioned.groupBy("_slice", *group_by).agg(*agg_cols)
    cumulative_window = Window.partitionBy(*group_by).orderBy("_slice")
    return last_group_totals.select(
        *group_by,
        *(
            agg.merge(name).over(cumulative_window).alias(name)
            for name, agg in aggregates.items()
        ),
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
    )


def with_tiers(df: DataFrame, num_tiers: int, **measures: Column) -> DataFrame:
    """Add a quantile tier for each measure: 1 + floor(num_tiers * rows with a smaller value / total rows).

    Equal values share a tier. Only distinct values are ranked; the few tier boundaries are then collected and applied
    to the rows without a join.
    """
    df = checkpoint_dataframe(df)
    row_count = df.count()
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    histogram = values.groupBy("measure", "value").agg(F.count("*").alias("ties"))
    cumulative_counts = with_running_aggregates(
        histogram,
        ["measure"],
        ["value"],
        reached=RunningAggregate(F.sum, F.col("ties")),
    )
    value_tiers = cumulative_counts.selectExpr(
        "measure",
        "value",
        f"1 + {num_tiers} * (reached - ties) div {row_count} AS tier",
        f"1 + {num_tiers} * reached div {row_count} AS tier_above",
    )
    boundaries = sorted(value_tiers.filter("tier < tier_above").collect())

    tier_cols = dict.fromkeys(measures, F.lit(1))
    for boundary in boundaries:
        name = list(measures)[boundary.measure]
        tier_cols[name] = F.when(
            measures[name] > boundary.value, boundary.tier_above
        ).otherwise(tier_cols[name])
    return df.withColumns(tier_cols)
