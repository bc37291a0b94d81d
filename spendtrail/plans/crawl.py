"""Discover tables in a directory tree of CSV files, infer their schemas and partitions, and register them.

Each top-level directory or file is a table, and each nested directory is a partition level. CSV tables resolve columns
by position, which breaks when two files order their columns differently. Each table is therefore stored as a Parquet
copy, with columns resolved by name from each file's own header. Data that does not fit the inferred schema is
quarantined.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendtrail.functions.money import sum_where
from spendtrail.functions.parsing import to_double
from spendtrail.functions.text import csv_cell
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.session import CODEGEN_SETTINGS, session_settings
from spendtrail.sources.text_files import with_csv_fields
from spendtrail.workspace import save_table

logger = logging.getLogger(__name__)

# A column is a string unless this share of its non-empty cells match one type. This tolerates a few malformed values.
MIN_TYPE_MATCH_RATIO = 0.95
# Choose the narrowest type that rejects at most this share of the cells that a wider type would accept.
MAX_MISMATCH_RATIO = 0.01

# Maps each column type, narrower before wider, to the cell types it can represent.
_COMPATIBLE_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "date": ("date",),
    "timestamp_ntz": ("date", "timestamp_ntz"),
    "boolean": ("boolean",),
}
_VISIBLE_CSV_PATTERN = r"(?i)^(?:[^/_.][^/]*/)*[^/_.][^/]*\.csv\z"
# Values such as postcodes would lose their leading zeros as numbers, so a single match makes the column a string.
_ZERO_PADDED_PATTERN = r"^ *+0\d++ *+\z"


def _parse_cell(cell: Column, data_type: str) -> Column:
    """Parse `cell` as `data_type`, returning null if it is invalid. Dates may be `yyyy-MM-dd` or `MM/dd/yyyy`."""
    if data_type == "boolean":
        return F.when(cell.rlike(r"(?i)^(?:true|false)\z"), cell.try_cast("boolean"))
    if data_type == "bigint":
        return F.when(
            cell.rlike(r"^-?\d{1,18}+(?:\.0*+)?\z"),
            F.substring_index(cell, ".", 1).try_cast("bigint"),
        )
    if data_type == "double":
        return to_double(cell)
    if data_type in ("date", "timestamp_ntz"):
        time_pattern = "" if data_type == "date" else r"(?:[ T]\d\d:\d\d.*)?"
        iso_value = F.regexp_replace(cell, r"^(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
        return F.when(
            cell.rlike(rf"^(?:\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}){time_pattern}\z"),
            iso_value.try_cast(data_type),
        )
    return cell


def _normalize_column_name(name: Column) -> Column:
    return F.btrim(F.lower(F.regexp_replace(name, "[^A-Za-z0-9]+", "_")), F.lit("_"))


def _deduplicate_column_names(names: Column) -> Column:
    """Append the 1-based position to each name that is empty or duplicates an earlier one."""
    return F.transform(
        names,
        lambda name, index: F.when(
            (name != "") & (F.array_position(names, name) == index + 1), name
        ).otherwise(
            F.concat(
                F.coalesce(F.nullif(name, F.lit("")), F.lit("column")),
                F.lit("__"),
                index + 1,
            )
        ),
    )


def _parse_file_layouts(text_lines_df: DataFrame) -> DataFrame:
    """Return `table_name`, header `width`, column `names` and `partition_values` per visible CSV file with a header."""
    headers_df = with_csv_fields(
        text_lines_df.filter(
            (F.col("line_no") == 1) & F.col("file_path").rlike(_VISIBLE_CSV_PATTERN)
        )
    )
    segments = F.split("file_path", "/")
    partition_dirs = F.slice(segments, 2, F.greatest(F.size(segments) - 2, F.lit(0)))
    raw_table_name = F.when(F.size(segments) > 1, segments[0]).otherwise(
        F.regexp_replace("file_path", r"(?i)\.csv\z", "")
    )
    partition_keys = F.transform(
        partition_dirs,
        lambda segment, depth: F.when(
            segment.contains("="), F.substring_index(segment, "=", 1)
        ).otherwise(F.concat(F.lit("partition_"), depth)),
    )
    normalized_df = headers_df.filter("fields IS NOT NULL").withColumn(
        "names", F.transform(F.concat("fields", partition_keys), _normalize_column_name)
    )
    return normalized_df.select(
        "file_path",
        _normalize_column_name(raw_table_name).alias("table_name"),
        F.size("fields").alias("width"),
        _deduplicate_column_names(F.col("names")).alias("names"),
        F.transform(
            partition_dirs, lambda segment: F.regexp_replace(segment, "^[^=]*=", "")
        ).alias("partition_values"),
    )


def _parse_records(
    text_lines_df: DataFrame, layout_lookup: SkewAwareLookup
) -> DataFrame:
    """Parse the lines whose field count matches the header, adding the layout and `cells` (fields, then partitions)."""
    valid_df = with_csv_fields(
        layout_lookup.join_to(text_lines_df.filter("line_no > 1"))
    ).filter("size(fields) = width")
    return valid_df.withColumn("cells", F.concat("fields", "partition_values"))


def _count_cell_types(records_df: DataFrame) -> DataFrame:
    """Count cells by table, column and `kind`, which is `empty`, `padded` or the cell's narrowest matching type."""
    cell = F.col("cell")
    cell_type = F.when(cell == "", "empty").when(
        cell.rlike(_ZERO_PADDED_PATTERN), "padded"
    )
    for data_type in _COMPATIBLE_TYPES:
        cell_type = cell_type.when(_parse_cell(cell, data_type).isNotNull(), data_type)
    cells_df = records_df.selectExpr(
        "*", "posexplode(cells) AS (place, cell)"
    ).withColumn("kind", cell_type.otherwise("string"))
    grouped = cells_df.groupBy(
        "table_name", F.expr("names[place] AS column_name"), "kind"
    )
    return grouped.agg(F.count("*").alias("cells"))


def _infer_columns(layouts_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per column in each table's headers, with its type inferred from all cells rather than a sample."""
    cell_type = F.col("kind")
    header_columns_df = layouts_df.selectExpr(
        "table_name", "width", "posexplode(names) AS (place, column_name)"
    )
    combined_df = header_columns_df.unionByName(
        _count_cell_types(records_df), allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("table_name", "column_name").agg(
        F.min("place").alias("place"),
        F.expr("every(place >= width) AS is_partition"),
        sum_where("cells", cell_type == "padded").alias("padded_cells"),
        sum_where("cells", cell_type != "empty").alias("filled_cells"),
        *(
            sum_where("cells", cell_type.isin(*compatible)).alias(data_type)
            for data_type, compatible in _COMPATIBLE_TYPES.items()
        ),
    )
    non_empty_count = counts_df.filled_cells
    min_matches = F.greatest(
        F.lit(1),
        non_empty_count * MIN_TYPE_MATCH_RATIO,
        F.greatest(*_COMPATIBLE_TYPES) * (1 - MAX_MISMATCH_RATIO),
    )
    min_matches = F.when(counts_df.padded_cells == 0, min_matches)
    data_type = F.coalesce(
        *(F.when(counts_df[name] >= min_matches, name) for name in _COMPATIBLE_TYPES),
        F.lit("string"),
    )
    match_count = F.coalesce(
        *(
            F.when(counts_df[name] >= min_matches, counts_df[name])
            for name in _COMPATIBLE_TYPES
        ),
        non_empty_count,
    )
    table_window = Window.partitionBy("table_name").orderBy(
        "is_partition", "place", "column_name"
    )
    return counts_df.select(
        "table_name",
        F.row_number().over(table_window).alias("column_no"),
        "column_name",
        data_type.alias("data_type"),
        "is_partition",
        non_empty_count,
        (non_empty_count - match_count).alias("misfit_cells"),
    )


def crawl(text_lines_df: DataFrame, folder: str, table_prefix: str) -> DataFrame:
    """Write and register each discovered table as `table_prefix` plus its name, and return the column metadata.

    The column metadata is also written to `folder`/columns. No data is dropped: every non-header line that is not
    loaded into a table is written to `folder`/quarantine with its `file_path`, `line_no`, `line_text` and a `reason`.
    A cell that does not match its column's type is null in the Parquet copy and is written to `folder`/misfits with
    its file path and line number. Rerunning the crawl overwrites the previous results.
    """
    if not re.fullmatch(r"[\w.]*", table_prefix, re.ASCII):
        raise ValueError(f"Not a valid start of a table name: {table_prefix!r}")
    layout_lookup = SkewAwareLookup(_parse_file_layouts(text_lines_df), "file_path")
    columns_df = save_table(
        _infer_columns(
            layout_lookup.rows, _parse_records(text_lines_df, layout_lookup)
        ),
        f"{folder}/columns",
    )
    quarantine_df = save_table(
        _find_malformed_lines(text_lines_df, layout_lookup), f"{folder}/quarantine"
    )
    logger.info(
        "Quarantined lines by reason: %s",
        dict(quarantine_df.groupBy("reason").count().collect()),
    )

    for (name,) in columns_df.select("table_name").distinct().toLocalIterator():
        table_filter = F.col("table_name") == name
        table_columns = sorted(columns_df.filter(table_filter).collect())
        aligned_df = _align_cells(
            text_lines_df, layout_lookup.rows.filter(table_filter), table_columns
        )
        typed_cols = [
            _parse_cell(aligned_df.cells[i], column.data_type).alias(column.column_name)
            for i, column in enumerate(table_columns)
        ]
        partition_cols = [
            column.column_name for column in table_columns if column.is_partition
        ]
        writer = (
            aligned_df.select(*typed_cols)
            .write.partitionBy(partition_cols)
            .option("path", f"{folder}/table_{name}")
        )
        with session_settings(aligned_df.sparkSession, CODEGEN_SETTINGS):
            save_table(
                _find_type_mismatches(aligned_df, table_columns),
                f"{folder}/misfits/table=table_{name}",
            )
            writer.saveAsTable(table_prefix + name, "parquet", "overwrite")
    return columns_df


def _find_malformed_lines(
    text_lines_df: DataFrame, layout_lookup: SkewAwareLookup
) -> DataFrame:
    parsed_df = with_csv_fields(
        layout_lookup.join_to(text_lines_df.filter("line_no > 1"), "left")
    )
    reason = (
        F.when(F.isnull("width"), "stray_file")
        .when(F.isnull("fields"), "broken_line")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
    )
    return parsed_df.select(
        "file_path", "line_no", "line_text", reason.alias("reason")
    ).filter("reason IS NOT NULL")


def _align_cells(
    text_lines_df: DataFrame, layouts_df: DataFrame, columns: list[Row]
) -> DataFrame:
    """Return the records of the files in `layouts_df`, with each file's `cells` reordered to match `columns`."""
    names = [column.column_name for column in columns]
    source_indexes = F.transform(
        F.lit(names), lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    records_df = _parse_records(
        text_lines_df,
        SkewAwareLookup(layouts_df.withColumn("places", source_indexes), "file_path"),
    )
    aligned_cells = F.transform("places", lambda index: csv_cell("cells", index))
    return records_df.select("file_path", "line_no", aligned_cells.alias("cells"))


def _find_type_mismatches(aligned_df: DataFrame, columns: list[Row]) -> DataFrame:
    map_args = []
    for i, column in enumerate(columns):
        if column.misfit_cells:
            cell = aligned_df.cells[i]
            map_args += [
                F.lit(column.column_name),
                F.when(_parse_cell(cell, column.data_type).isNull(), cell),
            ]
    mismatches = F.explode(F.create_map(*map_args).cast("map<string, string>")).alias(
        "column_name", "cell"
    )
    return (
        aligned_df.filter(F.lit(bool(map_args)))
        .select("file_path", "line_no", mismatches)
        .filter("cell IS NOT NULL")
    )
