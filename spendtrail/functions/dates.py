"""Date expressions for ages, horizons, maturity and period labels. None depends on the current time."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_days(day: Column | str, first_day: Column | str) -> Column:
    """Return the number of days from a customer's first order to `day`, starting at 0."""
    return F.datediff(day, first_day)


def cutoff_date(first_day: Column | str, days: Column | int = 60) -> Column:
    """Return the last day of the horizon that starts on `first_day`."""
    return F.date_add(first_day, days)


def within_horizon(age: Column, days: Column | int) -> Column:
    """Check whether a purchase falls within the horizon, inclusive of its last day."""
    return age <= days


def is_mature(
    first_day: Column | str, days: Column | int, as_of: Column | date
) -> Column:
    """Check whether the horizon ended on or before the run date `as_of`."""
    return cutoff_date(first_day, days) <= as_of


def snapshot_date(as_of: date) -> date:
    """Return the partition date of a run's snapshot, which is the day before the run date."""
    return as_of - timedelta(days=1)


def loaded_before(day: date) -> Column:
    """Check whether `loaded_at` is before 00:00 on `day`, regardless of the session time zone."""
    return F.expr(f"loaded_at < TIMESTAMP_NTZ '{day.isoformat()}'")


def year_week(day: Column | str) -> Column:
    """Format `day` as `yyyy-WW`, with weeks starting on Monday.

    Unlike ISO weeks, days before the first Monday of the year fall in week 00.
    """
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7)
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(week.cast("string"), 2, "0"),
    )


def week_start(day: Column | str) -> Column:
    """Return the first day of the same `year_week`: the most recent Monday, or January 1 if that is later."""
    return F.greatest(F.date_sub(day, F.weekday(day)), F.trunc(day, "year"))


def cohort_month(first_day: Column | str) -> Column:
    """Return the acquisition month as `yyyy-MM`."""
    return F.date_format(first_day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month_index: Column) -> Column:
    """Format a non-null `month_number` as `yyyy-MM`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
