"""Command-line interface to build and refresh a warehouse, inspect a landing folder and run named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelake.analytics import queries as analytics
from scorelake.identity import queries as identity
from scorelake.models import queries as models
from scorelake.plans import inspection
from scorelake.plans import queries as plans
from scorelake.plans.build import build_warehouse
from scorelake.plans.compaction import FILE_BYTES, compact_tables
from scorelake.plans.corrected import CorrectedStar
from scorelake.plans.key_repair import repair_match_keys
from scorelake.plans.raw_sql import query_raw
from scorelake.plans.restatement import RestatedStar
from scorelake.quality import queries as quality
from scorelake.quality.audit import check_constraints
from scorelake.session import build_session
from scorelake.sources.landing import Landing
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse, count_table_rows
from scorelake.streaming import queries as streaming
from scorelake.streaming.feeds import feed_clean_table
from scorelake.streaming.refresh import count_added_rows, run_refresh_loop, refresh
from scorelake.streaming.runner import REFRESH_INTERVAL_SECONDS


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, quality, analytics, models, identity)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open a warehouse, raising if it has no loads. A mistyped root would otherwise read as valid, empty tables."""
    warehouse = Warehouse(spark, root)
    if not warehouse.raw.loads():
        raise FileNotFoundError(f"nothing has been loaded into {root}")
    return warehouse


def _count_table_rows(tables: Mapping[str, Table]) -> DataFrame:
    return count_table_rows(
        {name: table.read() for name, table in tables.items()}
    ).orderBy("table_name")


def _build(
    spark: SparkSession, landing: str, warehouse: str, prefix: str = ""
) -> DataFrame:
    """Build every layer of the warehouse from the landing folder, overwriting existing data."""
    return _count_table_rows(
        build_warehouse(spark, landing, warehouse, prefix).tables()
    )


def _refresh(
    spark: SparkSession, landing: str, warehouse: str, prefix: str = ""
) -> DataFrame:
    """Incrementally update every layer with the files that landed since the last build or refresh."""
    added = refresh(spark, landing, warehouse, prefix)
    return count_added_rows(Warehouse(spark, warehouse), added=added).orderBy(
        "table_name"
    )


def _watch(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    prefix: str = "",
    every: int = REFRESH_INTERVAL_SECONDS,
) -> None:
    """Refresh at a fixed interval, given in seconds (five minutes by default), until interrupted."""
    run_refresh_loop(spark, landing, warehouse, prefix, every)


def _correct(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the corrected fact tables from the clean layer, deduplicating matches and deliveries."""
    store = _open_existing_warehouse(spark, warehouse)
    clean_layer = store.clean_layer()
    star_schema = CorrectedStar(store)
    star_schema.load_match_fact(clean_layer.matches, clean_layer.deliveries)
    star_schema.load_delivery_fact(clean_layer)
    return _count_table_rows(star_schema.tables())


def _restate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert matches into the restated fact tables and list those inserted or replaced."""
    store = _open_existing_warehouse(spark, warehouse)
    return RestatedStar(store).refresh(store.clean_layer())


def _repair(spark: SparkSession, warehouse: str, repaired: str) -> DataFrame:
    """Write the clean layer to another root, deduplicating matches and giving each a unique key."""
    return repair_match_keys(
        _open_existing_warehouse(spark, warehouse).clean_layer(),
        Warehouse(spark, repaired),
    )


def _compact(
    spark: SparkSession, warehouse: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the clean tables' small loads into fewer files, sorted by match."""
    store = _open_existing_warehouse(spark, warehouse)
    # Compaction discards batch labels, so first commit any batch that an interrupted refresh would replay.
    for table in store.clean_tables:
        feed_clean_table(store, table)
    return compact_tables(
        {table.layout.name: table for table in store.clean_tables}, file_bytes
    )


def _list(
    spark: SparkSession, landing: str, prefix: str = "", pattern: str = ".*"
) -> DataFrame:
    """List the landing files whose names match a prefix and a pattern, without reading their contents."""
    return inspection.matching_files(
        Landing(spark, landing, prefix).listing(), pattern
    ).orderBy("file_name")


def _usage(
    spark: SparkSession, landing: str, prefix: str = "", pattern: str = ".*"
) -> DataFrame:
    """Report the file count and total bytes under each landing folder, without reading file contents."""
    totals = inspection.folder_totals(
        Landing(spark, landing, prefix).listing(), pattern
    )
    return totals.filter("is_folder").orderBy("path")


def _scan(spark: SparkSession, landing: str, prefix: str = "") -> DataFrame:
    """Preview the records in a landing file or folder without loading them into the warehouse."""
    return inspection.scan_records(Landing(spark, landing, prefix).files())


def _manifest(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    prefix: str = inspection.MATCH_FILE_PREFIX,
    pattern: str = inspection.MATCH_FILE_PATTERN,
) -> DataFrame:
    """List the landing files with their warehouse load status."""
    return inspection.manifest(
        Landing(spark, landing).files(),
        Warehouse(spark, warehouse).raw.read(),
        prefix,
        pattern,
    )


def _audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate the stored tables against their declared key and column width constraints."""
    store = _open_existing_warehouse(spark, warehouse)
    check_results = check_constraints([*store.clean_tables, *store.star_tables])
    return check_results.orderBy(
        check_results.violations.desc(), "table_name", "column_name"
    )


def _sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL over the warehouse tables. The raw_documents view supports path access to any JSON field."""
    store = _open_existing_warehouse(spark, warehouse)
    for name, table in (store.tables() | CorrectedStar(store).tables()).items():
        table.read().createOrReplaceTempView(name)
    for name, df in zip(
        ("match_fact_restated", "delivery_fact_restated"), RestatedStar(store).read()
    ):
        df.createOrReplaceTempView(name)
    return query_raw(store.raw.read(), statement)


_COMMANDS = (
    *(_build, _refresh, _watch, _correct, _restate, _repair, _compact),
    *(_list, _usage, _scan, _manifest, _audit, _sql),
)


def _add_command(
    subparsers: argparse._SubParsersAction,
    name: str,
    handler: Callable[..., DataFrame | None],
) -> None:
    """Register a subcommand. Handler parameters after the session become arguments, or options if they have defaults."""
    help_text = inspect.getdoc(handler)
    subparser = subparsers.add_parser(name, help=help_text, description=help_text)
    subparser.set_defaults(run=handler)
    for parameter in list(inspect.signature(handler).parameters.values())[1:]:
        arg_type = int if parameter.annotation.startswith("int") else str
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
            )
    subparser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="otherwise print this many rows",
    )


def add_queries(
    parser: argparse.ArgumentParser, queries: Iterable[Callable[..., DataFrame]]
) -> None:
    """Register a subcommand for each query."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in queries:
        _add_command(subparsers, query.__name__, query)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run the chosen command, and print its result or write it to ``--output``."""
    arguments = vars(parser.parse_args(argv))
    handler, output_path, num_rows = (
        arguments.pop(name) for name in ("run", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)

    result = handler(SparkSession.getActiveSession() or build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        _add_command(subparsers, command.__name__.lstrip("_"), command)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a data folder or a warehouse."
    )
    add_queries(query_parser, discover_queries().values())
    run_command(parser, argv)
