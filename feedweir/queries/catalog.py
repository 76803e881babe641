"""Catalog of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.dates import REQUEST_DATE_FORMAT
from feedweir.queries import changes, loads, payloads, queue, runs, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (loads, changes, payloads, queue, runs, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name:26}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, day: date, now: datetime
) -> DataFrame:
    """Run the named query, passing the business date `day` and timestamp `now` if its signature accepts them."""
    time_kwargs = {
        "today": day,
        "last_day": day,
        "request_date": day.strftime(REQUEST_DATE_FORMAT),
        "now": now,
    }
    query_params = inspect.signature(QUERIES[name]).parameters
    return QUERIES[name](
        spark,
        data_dir,
        **{
            parameter: time_kwargs[parameter]
            for parameter in time_kwargs
            if parameter in query_params
        },
    )
