"""Exact distinct counts over sliding date windows, without exploding each row into every window that contains it.

For an N-day window, each entity's active days are grouped into islands (as in gaps and islands) whose internal gaps
are shorter than N. The entity is in the window from the first day of an island until N days after its last. The count
on any day is therefore the difference of two running sums: the islands started by that day, minus those that ended N
or more days earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def window_boundary_aggregates(
    entity_col: str, window_sizes: Sequence[int]
) -> list[Column]:
    """Return aggregates that count the islands starting and ending on each day, for each window size.

    The input must have one row per `entity_col` and `day`, with that entity's `previous_day` and `next_day`.
    """
    gap_exprs = {
        "begun": "datediff(day, previous_day)",
        "ended": "datediff(next_day, day)",
    }
    return [
        F.expr(
            f"count({entity_col}) FILTER (WHERE coalesce({gap_expr} >= {days}, true)) AS {boundary}_{days}"
        )
        for days in window_sizes
        for boundary, gap_expr in gap_exprs.items()
    ]


def rolling_distinct_count(days: int, window: WindowSpec) -> Column:
    """Count the distinct entities in the trailing `days` days, including the current row's day.

    The input must contain the daily `window_boundary_aggregates`, and `window` must be ordered by a numeric day index.
    """
    started_count = F.sum(f"begun_{days}").over(window)
    expired_count = F.sum(f"ended_{days}").over(
        window.rangeBetween(Window.unboundedPreceding, -days)
    )
    return started_count - F.coalesce(expired_count, F.lit(0))
