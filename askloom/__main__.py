"""Command line: ``python -m askloom QUERY --data DIR [--output DIR] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from askloom.jobs.transcripts import OUTPUT_FORMS
from askloom.plans import discover_queries
from askloom.session import build_session, tune_shuffle_partitions
from askloom.sources.folders import Folder
from askloom.sources.snapshots import write_snapshot


def main(
    arguments: Sequence[str] | None = None,
    queries: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one of the given queries, or list them all. By default they are the named queries."""
    queries = queries or discover_queries()
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.query is None:
        for name, query in sorted(queries.items()):
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    if options.query not in queries:
        parser.error(
            f"there is no query {options.query}; run without arguments to list them"
        )
    if options.data is None:
        parser.error("--data is required to run a query")

    query = queries[options.query]
    accepted_params = list(inspect.signature(query).parameters)[2:]
    parameters = dict(options.parameters) | (
        {"form": options.form} if options.form else {}
    )
    if unknown_params := sorted(parameters.keys() - accepted_params):
        parser.error(f"{options.query} has no parameter {', '.join(unknown_params)}")
    if options.output and "output_dir" in accepted_params:
        parameters["output_dir"] = options.output

    spark = build_session(options.master)
    data_dir = Folder(spark, options.data)
    if not data_dir.exists():
        parser.error(f"there is no folder {options.data}")
    tune_shuffle_partitions(spark, data_dir.size())
    result = query(spark, options.data, **parameters)
    if options.output:
        result = write_snapshot(result, f"{options.output}/{options.query}")
    result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askloom", description=main.__doc__)
    parser.add_argument(
        "query", nargs="?", help="the query to run; leave it out to list them"
    )
    parser.add_argument(
        "--data", help="folder with the input tables, each as NAME.parquet"
    )
    parser.add_argument(
        "--output", help="folder for the result and all that the query stores"
    )
    parser.add_argument(
        "--form", choices=OUTPUT_FORMS, help="how a chat job writes its messages"
    )
    parser.add_argument(
        "--set",
        dest="parameters",
        metavar="NAME=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
        help="another parameter of the query; the value is JSON or plain text",
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


if __name__ == "__main__":
    main()
