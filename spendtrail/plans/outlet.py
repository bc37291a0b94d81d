"""Load the outlet's CSV exports as typed sales lines. Column order varies between files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parsing import (
    PRICE_TYPE,
    QUANTITY_TYPE,
    to_decimal,
    to_order_date,
)
from spendtrail.functions.text import csv_cell
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.plans.validate import ValidationResult
from spendtrail.schema import SALES_COLUMNS
from spendtrail.sources.text_files import with_csv_fields
from spendtrail.workspace import checkpoint_dataframe, save_table

# The outlet's header name for each sales column, and its date format.
OUTLET_HEADERS = {
    "email": "Email",
    "order_id": "Order",
    "order_date": "Date",
    "quantity": "Qty",
    "price": "Unit Price",
}
OUTLET_DATE_FORMAT = "MM/dd/yyyy"


def _parse_file_layouts(text_lines: DataFrame) -> DataFrame:
    """Return the `width` and column `positions` of each file whose header has every sales column exactly once."""
    header_names = F.array(*map(F.lit, OUTLET_HEADERS.values()))
    is_valid_header = F.forall(
        header_names,
        lambda name: F.size(F.filter("fields", lambda field: field == name)) == 1,
    )
    positions = F.transform(
        header_names, lambda name: (F.array_position("fields", name) - 1).cast("int")
    )
    headers = with_csv_fields(text_lines.filter("line_no = 1")).filter(is_valid_header)
    return headers.select(
        "file_path", F.size("fields").alias("width"), positions.alias("positions")
    )


def parse_exports(text_lines: DataFrame) -> DataFrame:
    """Parse each data line into a `status` and either the five sales columns (if `ok`) or the raw `line_text`.

    The status is `bad_header` if the file has no valid header, and `bad_line` if the line is malformed or its field
    count differs from the header's. Unparseable values become null and the line remains `ok`.
    """
    data_lines = SkewAwareLookup(_parse_file_layouts(text_lines), "file_path").join_to(
        text_lines.filter("line_no > 1"), "left"
    )
    status = F.expr(
        "CASE WHEN width IS NULL THEN 'bad_header' WHEN size(fields) = width THEN 'ok' ELSE 'bad_line' END"
    )
    is_ok = F.col("status") == "ok"
    raw_columns = {
        name: F.when(is_ok, csv_cell("fields", F.get("positions", index)))
        for index, name in enumerate(OUTLET_HEADERS)
    }
    extracted = (
        with_csv_fields(data_lines)
        .withColumn("status", status)
        .withColumns(raw_columns)
    )
    return extracted.select(
        "file_path",
        "line_no",
        "status",
        "email",
        "order_id",
        to_order_date(F.col("order_date"), OUTLET_DATE_FORMAT).alias("order_date"),
        to_decimal(F.col("quantity"), QUANTITY_TYPE).alias("quantity"),
        to_decimal(F.col("price"), PRICE_TYPE).alias("price"),
        F.when(~is_ok, F.col("line_text")).alias("line_text"),
    )


def ingest_exports(text_lines: DataFrame, folder: str) -> ValidationResult:
    """Write the `ok` lines to `accepted`, which the daily job can read, and all others to `quarantine`."""
    parsed = checkpoint_dataframe(parse_exports(text_lines))
    accepted = parsed.filter("status = 'ok'").select(
        "file_path", "line_no", "status", *SALES_COLUMNS
    )
    rejected = parsed.filter("status <> 'ok'").select(
        "file_path", "line_no", "status", "line_text"
    )
    return ValidationResult(
        save_table(accepted, f"{folder}/accepted"),
        save_table(rejected, f"{folder}/quarantine"),
    )
