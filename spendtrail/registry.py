"""Query registry: the public functions of each package's `queries` module, all taking `(spark, data_dir)`."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

PACKAGES = (
    "operators",
    "sources",
    "plans",
    "archive",
    "reports",
    "identity",
    "models",
    "streaming",
)

_PARSERS = {date: date.fromisoformat, int: int, float: float}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"spendtrail.{package}.queries")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = value
    return queries


def get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    """Return a query's parameters after `spark` and `data_dir`. All of them have defaults."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def parse_arguments(query: Callable, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse string arguments into the types of the matching query parameters. Lists are comma-separated."""
    parameters = get_query_parameters(query)
    if unknown := sorted(raw_args.keys() - parameters.keys()):
        raise ValueError(
            f"{query.__name__} does not take {unknown}; it takes {list(parameters)}"
        )
    return {
        name: _parse_argument(text, parameters[name].annotation)
        for name, text in raw_args.items()
    }


def _parse_argument(text: str, annotation: Any) -> Any:
    if get_origin(annotation) is Sequence:
        return [
            _parse_argument(item, *get_args(annotation)) for item in text.split(",")
        ]
    return _PARSERS.get(annotation, str)(text)
