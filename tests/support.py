"""Helpers for building small test tables and comparing them regardless of row order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from martsync.queries.dataset import TABLES
from martsync.schema import ACCOUNTS, SALES, SOURCE_LINES
from martsync.sources.snapshot import Source

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime(2025, month, 10, 12) for month in range(1, 5)
)
EARLIER_LOAD = datetime(2025, 5, 1, 5, 15)
NOW = datetime(2025, 5, 2, 5, 15)
LATER = datetime(2025, 5, 2, 7, 15)
ACCOUNT = {"account_id": "a", "account_name": "Shop A", "is_main": 1, "status": 2}


def line(line_id: int | None = 1, **fields) -> dict:
    """Build a source line, defaulting to account ``a``, unit cost 10 and total cost 90."""
    return {
        "account_id": "a",
        "document_id": 7,
        "line_id": line_id,
        "sold_at": JANUARY,
        "doc_number": "007",
        "item_code": "X1",
        "item_title": "Tea",
        "quantity": 9,
        "unit_price": 20,
        "unit_cost": 10,
        "price_total": 180,
        "cost_total": 90,
        "doc_url": "https://docs.example.invalid/7",
        "client_id": 3,
        "employee_id": 4,
        "updated_at": JANUARY,
    } | fields


def stored(line_id: int = 1, **fields) -> dict:
    """Build the target row that an earlier load would have written for ``line(line_id)``."""
    return line(line_id) | ACCOUNT | {"created_at": EARLIER_LOAD} | fields


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    decimal_cols = {
        column.name for column in schema if isinstance(column.dataType, DecimalType)
    }
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_cols
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = SALES.stored
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_source(
    spark: SparkSession, *lines: dict, accounts: Iterable[dict] = (ACCOUNT,)
) -> Source:
    return Source(
        create_df(spark, lines, SOURCE_LINES), create_df(spark, accounts, ACCOUNTS)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` into a sorted list: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(table: pa.Table) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple("not a number" if value != value else value for value in row)
        for row in rows
    )


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, so DuckDB must not use them to simplify predicates.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class ExecutionMetrics:
    """Executed physical plans with their shuffled and scanned row counts."""

    each_plan: list[str] = field(default_factory=list)
    shuffled_rows: int = 0
    scanned_rows: Counter[str] = field(default_factory=Counter)

    @property
    def plans(self) -> str:
        return "\n".join(self.each_plan)

    def rows_read(self, name: str) -> int:
        """Return the total row count across all scans of the named Parquet table or directory."""
        return sum(
            row_count for scan, row_count in self.scanned_rows.items() if name in scan
        )


@contextmanager
def executions(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture metrics for queries run in the block, including writes and streams. Populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    metrics = ExecutionMetrics()
    yield metrics
    for execution_id in range(start_id, get_latest_execution_id()):
        if (execution := status_store.execution(execution_id)).isDefined():
            metrics.each_plan.append(execution.get().physicalPlanDescription())
            shuffle_metric_ids = set(
                re.findall(
                    r"shuffle records written,(\d+)",
                    execution.get().metrics().mkString(),
                )
            )
            metric_values = dict(
                re.findall(
                    r"(\d+) -> ([\d,]+)",
                    status_store.executionMetrics(execution_id).mkString(";"),
                )
            )
            metrics.shuffled_rows += sum(
                int(metric_values.get(metric_id, "0").replace(",", ""))
                for metric_id in shuffle_metric_ids
            )
            nodes = status_store.planGraph(execution_id).allNodes()
            for node in map(nodes.apply, range(nodes.size())):
                if node.name().startswith("Scan parquet"):
                    (rows_metric_id,) = re.findall(
                        r"number of output rows,(\d+)", node.metrics().mkString()
                    )
                    metrics.scanned_rows[node.desc()] += int(
                        metric_values.get(rows_metric_id, "0").replace(",", "")
                    )


class Stopped(Exception):
    """Raised to simulate a job crashing at a specific point."""


def stop(*arguments, **options):
    raise Stopped
