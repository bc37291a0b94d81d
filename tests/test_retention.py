"""Test the snapshot retention policy and expiration safeguards."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from spendtrail.archive.retention import (
    PERIOD_MONTHS,
    expire_snapshots,
    classify_snapshot_dates,
)
from spendtrail.operators.customer_log import build_log
from tests.frames import AS_OF, make_sales_lines

EXPECTED_STATUSES = {
    date(2024, 1, 31): "expired",
    date(2024, 2, 29): "period_end",
    date(2024, 6, 27): "expired",
    date(2024, 6, 28): "recent",
    date(2024, 7, 9): "recent",
}
RETAINED_DATES = [
    day for day, status in EXPECTED_STATUSES.items() if status != "expired"
]


@pytest.fixture
def snapshots(spark):
    log = build_log(
        make_sales_lines(spark, ("ann", "1", "2024-01-01", "1", "2")), AS_OF
    )
    return log.withColumn("partition_date", F.explode(F.lit(list(EXPECTED_STATUSES))))


@given(
    st.sets(st.dates(date(2022, 1, 1), date(2025, 1, 1)), min_size=1),
    st.sampled_from(list(PERIOD_MONTHS)),
)
def test_retention_covers_every_period_keeps_latest_date_and_is_idempotent(
    dates, period
):
    def get_period_indices(days):
        return {
            (12 * day.year + day.month - 1) // PERIOD_MONTHS[period] for day in days
        }

    retained_dates = {
        day
        for day, status in classify_snapshot_dates(dates, AS_OF, 3, period).items()
        if status != "expired"
    }
    assert max(dates) in retained_dates and get_period_indices(
        retained_dates
    ) == get_period_indices(dates)
    assert (
        "expired"
        not in classify_snapshot_dates(retained_dates, AS_OF, 3, period).values()
    )


def test_expiration_rejects_managed_table_to_prevent_file_deletion(
    spark, snapshots, table
):
    snapshots.write.partitionBy("partition_date").saveAsTable(table)
    with pytest.raises(ValueError, match="external"):
        expire_snapshots(spark, table, AS_OF)
    assert spark.table(table).count() == len(EXPECTED_STATUSES)
