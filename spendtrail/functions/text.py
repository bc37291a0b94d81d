"""String helpers for email addresses and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_customer(email: Column) -> Column:
    """Check whether `email` is non-null and non-empty. It is not trimmed, so a single space counts as a customer."""
    return email.isNotNull() & (email != "")


def fold_email(email: Column | str) -> Column:
    """Normalise `email` by trimming spaces and converting it to lower case."""
    return F.lower(F.trim(email))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields; null if a quoted field is not closed directly before a comma or the end of line.

    Spark's `from_csv` needs the field count up front and silently repairs broken quoting, so it cannot detect
    malformed lines.
    """
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), F.transform(raw_fields, _unquote)
    )


def csv_fields_sql(line: str) -> str:
    """Return the SQL equivalent of `csv_fields`, since persistent views can only be defined in SQL."""
    raw_fields = f"regexp_extract_all({line} || ',', {sql_literal(f'({_FIELD}),')})"
    unquoted = """if(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE {sql_literal(_WELL_FORMED_LINE)} THEN transform({raw_fields}, cell -> {unquoted}) END"
    )


def csv_cell(fields: Column | str, index: Column | int) -> Column:
    """Return the field at the zero-based `index`, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))
