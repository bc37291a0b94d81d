"""Parse raw string values into dates and numbers.

Spark's casts are too lenient (`2024-5`, `NaN`, `1d`, non-ASCII digits), so each cast is guarded by a regex.
Null and empty values are treated as missing. Any other unparseable value is malformed: it becomes null, or fails
the job when `strict` is set.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.functions.text import sql_literal

QUANTITY_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(19,4)"

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fast paths for the common number and count formats, which need no further validation.
_PLAIN_NUMBER_PATTERN = r"^\d{1,18}+\.?+\d{0,18}+\z"
_PLAIN_COUNT_PATTERN = r"^\d{1,9}+(?:\.0)?+\z"


def with_pushdown_barrier(value: Column | str) -> Column:
    """Wrap `value` in a generator to block predicate pushdown of later filters on the resulting column.

    Spark inlines a projected column's expression into every filter that it pushes below the projection, so the value
    would be parsed again for each filter. It cannot inline a generator.
    """
    return F.explode(F.array(value))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether `text` is non-empty but was parsed to null."""
    return parsed.isNull() & text.isNotNull() & (text != "")


def raise_if_malformed(text: Column, parsed: Column) -> Column:
    """Return `parsed`, or raise an error that includes `text` if it is malformed."""
    return F.when(
        is_malformed(text, parsed),
        F.raise_error(F.concat(F.lit("Malformed value: "), text)),
    ).otherwise(parsed)


def to_order_date(text: Column, fmt: str | None = None, strict: bool = False) -> Column:
    """Parse the date prefix of `text`, ignoring any trailing time or UTC offset.

    `fmt` is a fixed-width Spark date pattern such as `MM/dd/yyyy`; the default is `yyyy-MM-dd`.
    """
    if fmt is None:
        order_date = F.when(
            text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
        )
    else:
        parsed = F.try_to_date(F.substring(text, 1, len(fmt)), fmt)
        order_date = F.when(F.year(parsed) > 0, parsed)
    return raise_if_malformed(text, order_date) if strict else order_date


def to_exact_date(text: Column) -> Column:
    """Parse `text` as a date only if the entire string matches `yyyy-MM-dd`."""
    return F.when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def to_decimal(text: Column, decimal_type: str, strict: bool = False) -> Column:
    """Parse `text` as `decimal_type`, rounding half away from zero. Values that overflow the type are malformed."""
    # Even try_cast throws on an extreme exponent, so range-check the value as a double first.
    magnitude = F.abs(text.try_cast("double"))
    castable = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN),
        F.when(magnitude < 1e-39, "0").when(magnitude < 1e38, text),
    )
    number = castable.try_cast(decimal_type)
    return raise_if_malformed(text, number) if strict else number


def to_double(text: Column) -> Column:
    """Parse `text` as a finite double."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf"))),
        number,
    )


def to_count(text: Column) -> Column:
    """Parse `text` as an int if it is a whole number: `2.0` becomes 2, `2.5` becomes null."""
    # The lambda ensures the decimal is parsed only once. It also makes Spark split the generated code for wide rows
    # into several small methods, instead of one that is too large for the JVM to optimise.
    whole_number = F.get(
        F.filter(
            F.array(to_decimal(text, "decimal(38,28)")), lambda number: number % 1 == 0
        ),
        0,
    )
    return (
        F.when(text.rlike(_PLAIN_COUNT_PATTERN), text.try_cast("double"))
        .otherwise(whole_number)
        .try_cast("int")
    )


def parse_cell_sql(text: str, data_type: str) -> str:
    """Return the SQL equivalent of `to_exact_date`, `to_double` or `to_count`, for use in a persistent view.

    Other data types remain strings, with empty values converted to null.
    """
    number = f"try_cast({text} AS double)"
    is_number = f"{text} RLIKE {sql_literal(_NUMBER_PATTERN)}"
    date_pattern = sql_literal(rf"{_ISO_DATE_PATTERN}\z")
    return {
        "date": f"if({text} RLIKE {date_pattern}, try_cast({text} AS date), NULL)",
        "double": f"if({is_number} AND abs({number}) < double('inf'), {number}, NULL)",
        "int": f"if({is_number} AND {number} % 1 = 0, try_cast({number} AS int), NULL)",
    }.get(data_type, f"nullif({text}, '')")
