"""Check that the skew-aware operators match their plain Spark equivalents and balance rows across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from spendtrail.operators.ordering import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
    with_tiers,
)
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.session import session_settings
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


def largest_partition_share(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    key = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(0, 6_000, numPartitions=32).selectExpr(key)


@pytest.fixture
def lookup(skewed):
    return skewed.filter("key NOT LIKE '1%'").groupBy("key").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, lookup, how):
    assert_same_rows(
        SkewAwareLookup(lookup, "key").join_to(skewed, how),
        skewed.join(lookup, "key", how),
    )


def test_lookup_join_balances_duplicate_rows_and_null_keys(skewed, lookup):
    assert (
        largest_partition_share(
            skewed.join(lookup, "key", "left").filter("count IS DISTINCT FROM 0")
        )
        > 1 / 3
    )
    joined = SkewAwareLookup(lookup, "key").join_to(skewed, "left")
    assert largest_partition_share(joined.filter("count IS DISTINCT FROM 0")) < 0.2


def test_lookup_join_balances_one_percent_hot_key_with_many_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, 0, id) AS key"
    )
    lookup = SkewAwareLookup(df.groupBy("key").count(), "key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert largest_partition_share(lookup.join_to(df)) < 0.006


def test_lookup_join_rejects_unsupported_join_type(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        SkewAwareLookup(lookup, "key").join_to(skewed, "full")


@pytest.mark.parametrize("group_by", [[], ["owner"]])
def test_running_aggregates_match_window_when_groups_span_partitions(spark, group_by):
    df = spark.range(3_000).selectExpr(
        "id",
        "if(id % 2 = 0, 20, id % 41) AS owner",
        "cast(id % 7 * 0.0000001 AS decimal(38,7)) AS amount",
    )
    aggregates = {
        "place": row_number(),
        "total": RunningAggregate(F.sum, F.col("amount")),
        "previous": RunningAggregate(F.min, F.col("id"), inclusive=False),
    }
    window = Window.partitionBy(*group_by).orderBy(F.desc("id"))
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.lag("id").over(window),
    )
    assert_same_rows(
        with_running_aggregates(df, group_by, [F.desc("id")], **aggregates), expected
    )


def test_running_aggregates_balance_rows_across_partitions(spark):
    numbered = with_running_aggregates(
        spark.range(40_000), [], ["id"], place=row_number()
    )
    assert largest_partition_share(numbered.filter("place > 0")) < 0.2


@pytest.mark.parametrize(
    "values", [[], [4], [3, 1], [1] * 13 + [2, 3, 3, 9], list(range(-50, 53))]
)
def test_tiers_are_based_on_count_of_strictly_smaller_values(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value int")
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // len(values))
        for value in values
    ]
    assert_same_rows(with_tiers(df, 5, tier=F.col("value")), expected)
