"""Audit written tables against the key and width constraints declared in their table specs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, quoted
from scorelake.operators.constraints import (
    foreign_key_report,
    primary_key_report,
    width_report,
)
from scorelake.operators.stacking import counts_per_key, union_by_name
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_constraints(tables: Sequence[Table]) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` per constraint. ``tables`` must include every referenced table."""
    dfs_by_name = {table.layout.name: table.read() for table in tables}
    specs = [table.layout for table in tables]
    primary_keys = {
        (spec.name, spec.key): dfs_by_name[spec.name].select(spec.key)
        for spec in specs
        if spec.key
    }
    foreign_keys = {
        (spec.name, column): (
            dfs_by_name[spec.name].select(column),
            dfs_by_name[parent.name].select(parent.key),
        )
        for spec in specs
        for column, parent in spec.parents.items()
    }

    reports = []
    if primary_keys:
        reports.append(
            with_sql_columns(
                primary_key_report(primary_keys),
                rule="'primary_key'",
                violations="null_keys + surplus_rows",
            )
        )
    if foreign_keys:
        reports.append(
            with_sql_columns(
                foreign_key_report(foreign_keys),
                rule="'foreign_key'",
                violations="orphan_rows",
            )
        )
    for spec in specs:
        if spec.widths:
            width_results = width_report(
                dfs_by_name[spec.name], spec.widths
            ).withColumnRenamed("values_checked", "rows_checked")
            reports.append(
                with_sql_columns(
                    width_results, table_name=quoted(spec.name), rule="'width'"
                )
            )
    return union_by_name(
        report.select("table_name", "column_name", "rule", "rows_checked", "violations")
        for report in reports
    )


def audit_star(warehouse: Warehouse) -> DataFrame:
    """Store and return the findings for each star schema constraint, logging violations. Nothing is blocked or removed."""
    findings = warehouse.star_findings.replace(check_constraints(warehouse.star_tables))
    for finding in findings.filter("violations > 0").collect():
        log.warning(
            "%(table_name)s.%(column_name)s breaks its %(rule)s rule in %(violations)d rows",
            finding.asDict(),
        )
    return findings


def audit_match_numbers(warehouse: Warehouse) -> DataFrame:
    """Store and return match numbers with duplicate clean headers (``repeated``) or no header (``orphaned``).

    The affected rows are left unchanged.
    """
    matches, players, deliveries = warehouse.clean_layer()
    counts = counts_per_key(
        "match_type_number",
        match_count=matches,
        roster_count=players,
        delivery_count=deliveries,
    )
    invalid_keys = with_sql_columns(
        counts.filter("match_count != 1"),
        problem="IF(match_count = 0, 'orphaned', 'repeated')",
    )
    problems = warehouse.match_number_problems.replace(invalid_keys)
    if not problems.isEmpty():
        log.warning(
            "some match numbers are repeated or orphaned; see %s",
            warehouse.match_number_problems.path,
        )
    return problems
