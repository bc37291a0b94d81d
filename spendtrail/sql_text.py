"""Reference SQL for the queries, written in the DuckDB dialect. The tests validate query results against it.

Each statement is a file in the `sql` directory of its query's package. A `$name` placeholder expands to the contents
of `name.sql`, so shared logic is defined only once.
"""

from pathlib import Path
from string import Template


def expand_sql(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with the named statement."""
    template = Template(sql)
    return template.substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    )


def load_sql(name: str) -> str:
    """Load the statement `name` with all placeholders expanded."""
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(
            f"Expected one SQL file named {name}.sql, found {len(matches)}"
        )
    return expand_sql(matches[0].read_text(encoding="utf-8"))
