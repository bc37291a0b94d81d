"""Validate sales lines before the daily job and quarantine those with a malformed date, quantity or price."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parsing import with_pushdown_barrier, is_malformed
from spendtrail.operators.sales import typed_sales_columns
from spendtrail.session import CONCURRENT_WRITER_SETTINGS, session_settings
from spendtrail.workspace import save_table, create_scratch_folder


class MalformedLinesError(ValueError):
    """Raised when strict validation finds a malformed value."""


class ValidationResult(NamedTuple):
    """The accepted and quarantined tables written by a job."""

    accepted: DataFrame
    quarantined: DataFrame


def with_validation_errors(lines: DataFrame) -> DataFrame:
    """Add `typed`, a struct of parsed values, and `faults`, a comma-separated list of malformed columns.

    Missing values are not validation errors.
    """
    typed_columns = typed_sales_columns(lines)
    parsed = lines.withColumn(
        "typed",
        with_pushdown_barrier(
            F.struct(*(column.alias(name) for name, column in typed_columns.items()))
        ),
    )
    errors = (
        F.when(is_malformed(F.col(name).cast("string"), parsed.typed[name]), name)
        for name in typed_columns
    )
    return parsed.withColumn("faults", F.concat_ws(",", *errors))


def validate_lines(
    lines: DataFrame, folder: str | None = None, strict: bool = False
) -> ValidationResult:
    """Write valid lines to `accepted` with typed values, and invalid ones to `quarantine` with raw values and `faults`.

    Without a `folder`, both outputs are partitions of one scratch table, so `lines` is read and parsed only once.
    With `strict`, any malformed value raises `MalformedLinesError` before anything is written.
    """
    checked = with_validation_errors(lines)
    invalid_lines = checked.filter("faults <> ''").drop("typed")
    if strict and (
        example := invalid_lines.select(
            "faults", "order_date", "quantity", "price"
        ).first()
    ):
        raise MalformedLinesError(
            f"The input has malformed values, for example {example.asDict()}"
        )
    typed_columns = {
        name: checked.typed[name] for name in checked.select("typed.*").columns
    }
    if folder is None:
        return _split_valid_and_invalid(checked, typed_columns)
    valid_lines = (
        checked.filter("faults = ''").withColumns(typed_columns).drop("typed", "faults")
    )
    return ValidationResult(
        save_table(valid_lines, f"{folder}/accepted"),
        save_table(invalid_lines, f"{folder}/quarantine"),
    )


def _split_valid_and_invalid(
    checked: DataFrame, typed_columns: dict[str, Column]
) -> ValidationResult:
    spark = checked.sparkSession
    is_invalid = F.col("faults") != ""
    raw_columns = {
        f"_raw_{name}": F.when(is_invalid, F.col(name)) for name in typed_columns
    }
    flagged = checked.withColumns(
        {**raw_columns, **typed_columns, "is_faulty": is_invalid}
    ).drop("typed")
    folder = f"{create_scratch_folder(spark, 'validated')}/lines"
    with session_settings(spark, CONCURRENT_WRITER_SETTINGS):
        flagged.write.parquet(folder, partitionBy="is_faulty")
    stored = spark.read.schema(flagged.schema).parquet(folder)
    invalid_lines = stored.filter("is_faulty").withColumns(
        {name: F.col(raw_name) for name, raw_name in zip(typed_columns, raw_columns)}
    )
    return ValidationResult(
        stored.filter("NOT is_faulty").drop(*raw_columns, "faults", "is_faulty"),
        invalid_lines.drop(*raw_columns, "is_faulty"),
    )
