"""Generate a small shop dataset full of edge cases. All data, including malformed values, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendtrail.schema import build_log_schema
from spendtrail.sources.shop import LINE_EDITS_SCHEMA, ORDER_LINES_SCHEMA

TEXT_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "line_edits": LINE_EDITS_SCHEMA,
    "outlet_exports": TEXT_LINES_SCHEMA,
    "log_archive": TEXT_LINES_SCHEMA,
    "email_changes": "change_id bigint, old_email string, new_email string, changed_at timestamp_ntz",
    "erasure_requests": "request_id bigint, email string, requested_at timestamp_ntz",
    "sku_catalog": "sku string, sku_name string, category string, list_price decimal(10,2)",
    "job_runs": "run_id bigint, started_at timestamp_ntz, outcome string",
    "account_reviews": "review_id bigint, email string, verdict string, reviewed_at timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string",
    "part": "p_partkey bigint, p_retailprice double",
}

HOT_KEY_EMAIL = "market@hub.test"
REGULAR_EMAILS = [f"c{i}@shop.test" for i in range(90)]
PLACEHOLDER_EMAILS = [
    None,
    "",
    " ",
    "null",
    "email",
    "N/A",
    "@",
    "a@",
    "aa@",
    "#1@shop.test",
]
VARIANT_EMAILS = [
    "C1@shop.test",
    " c1@shop.test ",
    "é@shop.test",
    "É@shop.test",
    "e\u0301@shop.test",
]
WIDE_EMAILS = [
    "\U0001f381@shop.test",
    "\uff21@shop.test",
    "x" * 400 + "@shop.test",
    "x" * 401 + "@shop.test",
]
CSV_SPECIAL_CHAR_EMAILS = [
    '"a, b"@shop.test',
    'q"r@shop.test',
    "back\\slash@shop.test",
    '""',
    "two\nlines@shop.test",
    "cr\r\n@x",
]
EMAILS = (
    REGULAR_EMAILS
    + PLACEHOLDER_EMAILS
    + VARIANT_EMAILS
    + WIDE_EMAILS
    + CSV_SPECIAL_CHAR_EMAILS
)

MALFORMED_DATES = [
    None,
    "",
    "pending",
    "17/03/2023",
    "2023-02-29",
    "0000-00-00",
    "2024-5-1",
    " 2024-05-01",
    "2024-05",
]
EDGE_CASE_DATES = [
    "1970-01-01",
    "2042-03-09",
    "2024-06-30",
    "2024-07-01",
    "2024-07-02",
    "2024-06-01junk",
    "2023-01-01",
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "$12.00",
    "14,50",
    "1 pc",
    "1e",
    "\u0661",
    "\t1",
    "1\n",
    "1e40",
    ".",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "+2",
    " 3 ",
    "1e1",
    "25E-1",
    ".5",
    "2.",
    "0.0005",
    "-0.00005",
    "1000000000",
    "1.23456",
]
SKUS = [f"SKU-{i}" for i in range(12)]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self) -> date:
        """Return a random date in 30-day steps with one day of jitter, so many sales fall on or next to a horizon boundary."""
        return date(2024, 7, 1) - timedelta(
            30 * self.randrange(26) + self.choice((0, 0, 1, -1))
        )

    def moment_near(self, day: date) -> datetime:
        offset_hours = self.choice(
            (0, 0, 9, 24, 7 * 24, 8 * 24, 30 * 24, 95 * 24, -24, -30 * 24)
        )
        return datetime(day.year, day.month, day.day) + timedelta(hours=offset_hours)

    def number(self, default: str):
        return self.mostly(default, MALFORMED_NUMBERS + EDGE_CASE_NUMBERS, 0.2)

    def sale(self, day: date) -> tuple:
        date_str = self.choice((f"{day}", f"{day} 23:30:00", f"{day}T23:30:00-05:00"))
        return (
            self.mostly(self.randrange(400), [None, 7, -1], 0.2),
            self.mostly(self.choice(EMAILS), [HOT_KEY_EMAIL], 1 / 3),
            self.mostly(date_str, MALFORMED_DATES + EDGE_CASE_DATES),
            self.number(str(self.randint(1, 3))),
            self.number(self.choice(("10.00", "8.00", "7.99", "12.3456"))),
            self.mostly(self.choice(SKUS), [None, "", "sku-1", "UNLISTED"]),
        )


def _generate_csv_line(rng: _RandomDataGenerator, fields: list) -> str:
    def format_field(field) -> str:
        text = field or ""
        must_quote = "," in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.02
            else text
        )

    line = ",".join(map(format_field, fields))
    return rng.mostly(
        line, ["", f"{line},", line.rpartition(",")[0], f'"{line}', f'"x"y{line}']
    )


def _files_to_line_rows(files: dict[str, list]) -> list[tuple]:
    """Flatten files into (file_path, line_no, line_text) rows. A None entry marks a missing line and is skipped."""
    rows = (
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return [row for row in rows if row[2] is not None]


def _generate_order_lines(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for line_id in range(900):
        day = rng.day()
        rows.append(
            (
                rng.mostly(line_id, [5, 6]),
                *rng.sale(day),
                rng.choice((None, "gift")),
                rng.moment_near(day),
            )
        )
    reloaded_rows = [
        (*row[:-1], row[-1] + timedelta(rng.choice((0, 0, 200))))
        for row in rng.choices(rows, k=100)
    ]
    undated_row = (
        9_000,
        None,
        "undated@shop.test",
        "pending",
        "1",
        "2",
        None,
        None,
        datetime(2024, 7, 1),
    )
    return [*rows, *reloaded_rows, undated_row]


def _generate_line_edits(
    rng: _RandomDataGenerator, order_lines: list[tuple]
) -> list[tuple]:
    rows = [
        (999, 9_000, "delete", datetime(2024, 7, 2), *[None] * 6, datetime(2024, 7, 2))
    ]
    for edit_id in range(200):
        line = rng.choice(order_lines)
        operation = rng.mostly(
            rng.choice(("upsert", "upsert", "delete")), [None, "UPSERT", "void"]
        )
        order_id, email, *other_fields = rng.sale(rng.day())
        edited_at = rng.moment_near(line[-1].date())
        values = (order_id, rng.mostly(email, ["new@shop.test"]), *other_fields)
        rows.append(
            (
                edit_id,
                rng.mostly(line[0], [-4, 5]),
                operation,
                edited_at,
                *values,
                rng.moment_near(rng.day()),
            )
        )
    return rows + rng.choices(rows, k=20)


def _generate_outlet_exports(rng: _RandomDataGenerator) -> list[tuple]:
    default_header = "Email,Order,Date,Qty,Unit Price"
    invalid_headers = [
        "Order,Date,Qty",
        f"{default_header},Qty",
        f'"{default_header}',
        None,
    ]
    headers = [
        default_header,
        'Note,"Unit Price",Qty,Date,Order,Email,Note',
        *invalid_headers,
    ]
    files = {}
    for i, header in enumerate(headers):
        lines = [header]
        for _ in range(60):
            fields = {
                "Email": rng.choice(EMAILS[70:]),
                "Order": rng.mostly(f"#{rng.randrange(40)}", [None]),
                "Date": rng.mostly(
                    f"{rng.day():%m/%d/%Y} 10:15",
                    ["02/30/2024", "1/2/2024", "2024-01-02", None],
                ),
                "Qty": rng.number("1"),
                "Unit Price": rng.number("10.0"),
                "Note": 'wrap, "fragile"',
            }
            lines.append(
                _generate_csv_line(
                    rng,
                    [
                        fields[name.strip('"')]
                        for name in (header or default_header).split(",")
                    ],
                )
            )
        files[f"exports/2024-0{i + 1}-01/lines.csv"] = lines
    return _files_to_line_rows(files)


def _generate_log_archive(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_line() -> str:
        fields = [
            rng.choice(EMAILS[80:]),
            "2024-01-01",
            "2024-03-01",
            *["10.0", "2.0", "5.0"] * 8,
        ]
        if rng.random() < 0.5:
            edge_cases = [
                "#REF",
                "2.5",
                "4.0",
                "10.0005",
                "3e9",
                "2024-05-31",
                "2024-01-01 ",
            ]
            edge_cases += MALFORMED_NUMBERS + EDGE_CASE_NUMBERS
            fields[
                rng.choice((1, 2, 3, 4, rng.randrange(1, 27), rng.randrange(15, 27)))
            ] = rng.choice(edge_cases)
        return _generate_csv_line(rng, fields)

    header = ",".join(build_log_schema().names)
    valid_names = [
        "2024-01-30/a",
        "2024-03-31/a",
        "2024-03-31/B-2",
        "2024-05-31/a",
        "2024-06-29/a",
        "2024-06-30/a",
    ]
    invalid_names = [
        "2024-02-30/a",
        "2024-W01-1/a",
        "2024-04-30/1st",
        "2024-04-30/deeper/a",
        "2024-06-30/_hidden",
    ]
    paths = [
        f"snapshots/partition_date={name}.csv" for name in valid_names + invalid_names
    ]
    paths += [
        "snapshots/_staging/a.csv",
        "../outside.csv",
        "/absolute.csv",
        "snapshots/a:b.csv",
    ]
    files = {path: [header, *(generate_line() for _ in range(50))] for path in paths}
    files["snapshots/partition_date=2024-06-23/empty.csv"] = [header]
    files["snapshots/partition_date=2024-06-24/headless.csv"] = [
        None,
        generate_line(),
        None,
        generate_line(),
    ]
    for conflicting_path in (
        "snapshots",
        "snapshots/partition_date=2024-06-29/a.csv/b.csv",
    ):
        files[conflicting_path] = [header]
    return _files_to_line_rows(files)


def _generate_email_changes(rng: _RandomDataGenerator) -> list[tuple]:
    start = datetime(2024, 1, 1)
    chain = rng.sample(
        REGULAR_EMAILS[:30] + [f"never{i}@shop.test" for i in range(20)], 50
    )
    changes = [
        (old, new, start + timedelta(days))
        for days, (old, new) in enumerate(zip(chain, chain[1:]))
    ]
    changes += [
        (*rng.choices(EMAILS[60:], k=2), start + timedelta(rng.randrange(3)))
        for _ in range(45)
    ]
    changes += [(email, HOT_KEY_EMAIL, start) for email in REGULAR_EMAILS[30:40]] + [
        (HOT_KEY_EMAIL, HOT_KEY_EMAIL, start)
    ]
    rows = [
        (change_id, *change)
        for change_id, change in enumerate(rng.sample(changes, len(changes)))
    ]
    return rows + rng.choices(rows, k=10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    order_lines = _generate_order_lines(rng)
    start = datetime(2024, 1, 1)
    edge_case_floats = [None, float("nan"), float("inf"), 1e20, -1.5, 0.0625]
    erasure_emails = [
        None,
        "",
        "  ",
        " C85@SHOP.TEST ",
        "c85@shop.test",
        "É@shop.test",
        "NULL",
        "nobody@shop.test",
    ]
    prices = [Decimal("10.00"), Decimal("10.00"), Decimal("8.00"), Decimal(0), None]
    return {
        "order_lines": order_lines,
        "line_edits": _generate_line_edits(rng, order_lines),
        "outlet_exports": _generate_outlet_exports(rng),
        "log_archive": _generate_log_archive(rng),
        "email_changes": _generate_email_changes(rng),
        "erasure_requests": [
            (request_id, email, start)
            for request_id, email in enumerate(erasure_emails)
        ],
        "sku_catalog": [
            (sku, sku.lower(), rng.choice(("tea", "ink", "", None)), rng.choice(prices))
            for sku in SKUS
        ],
        "job_runs": [
            (
                run_id,
                start + timedelta(run_id, hours=23),
                rng.mostly("succeeded", ["failed", "Succeeded", None], 0.02),
            )
            for run_id in range(182)
        ],
        "lineitem": [
            (
                rng.randrange(70),
                rng.mostly(rng.randrange(12), [None]),
                rng.mostly(2.0, edge_case_floats),
            )
            for _ in range(300)
        ],
        "orders": [
            (
                key,
                rng.mostly(key % 14, [None]),
                rng.mostly(datetime(1995, 1, 1, 23) + timedelta(10 * key), [None]),
            )
            for key in range(60)
        ],
        "customer": [
            (key, rng.mostly(f"Customer {key}", [None, "", "Customer 1"], 0.3))
            for key in range(12)
        ],
        "part": [(key, rng.mostly(9.75, edge_case_floats, 0.4)) for key in range(10)],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
