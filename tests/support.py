"""Test helpers for building input data and comparing results."""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.odd_rows import build_extract_table
from vaultloom import shop
from vaultloom.model import Source
from vaultloom.plans.warehouse import Warehouse
from vaultloom.queries.definitions import load_sql_statement
from vaultloom.sources.extracts import build_extract_schema

# Disable automatic broadcast joins to get the query plans used for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def weekly_load_ts(week: int) -> datetime:
    return datetime(2025, 1, 6, 2) + timedelta(weeks=week - 1)


def extracts(
    spark: SparkSession, source: Source, *rows: tuple, first_row_id: int = 0
) -> DataFrame:
    """Build an extract DataFrame from (week, *business_values) tuples. Trailing nulls may be omitted."""
    records = [
        {
            "row_id": row_id,
            "load_ts": weekly_load_ts(week),
            "arrived_at": weekly_load_ts(week),
            **dict(zip(source.columns, values)),
        }
        for row_id, (week, *values) in enumerate(rows, first_row_id)
    ]
    return spark.createDataFrame(
        build_extract_table(source, records), build_extract_schema(source)
    )


def write_shop_exports(
    folder: Path, n_customers: int, n_products: int, n_orders: int
) -> None:
    """Write full CSV exports with five returns. Orders after the 21st reference the last customer and product."""
    customer_product_pairs = [
        (n % 20, n % 10) if n < 21 else (n_customers - 1, n_products - 1)
        for n in range(n_orders)
    ]
    # Names and email addresses are synthetic test data.
    lines_by_source = {
        shop.CUSTOMERS: [
            f"C{n},Testa Madeup {n}, box{n}@madeup.example,2023-05-10"
            for n in range(n_customers)
        ],
        shop.PRODUCTS: [f"P{n},Mug {n},Tea,{n}.5" for n in range(n_products)],
        shop.ORDERS: [
            f"O{n},C{customer},P{product},2024-01-05,2"
            for n, (customer, product) in enumerate(customer_product_pairs)
        ],
        shop.RETURNS: [
            f"R{n},O{n},P{n},C{n},2024-01-15,12.00,Broken" for n in range(5)
        ],
    }
    folder.mkdir(parents=True)
    for source, records in lines_by_source.items():
        header = ",".join(field.header for field in source.fields)
        (folder / f"{source.record_source}.csv").write_text(
            "\n".join([header, *records])
        )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or rows.columns
    return [
        tuple(row)
        for row in rows.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def run_named_sql(folder: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements against a delivery folder."""
    return run_sql(folder, load_sql_statement(name))


def run_sql(folder: str, sql: str) -> pa.Table:
    return _connect_duckdb(folder).sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match on the expected columns, ignoring row order and floating-point rounding error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual = actual.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[name], value)
            for name, value in expected_row.items()
        ), f"{actual_row} != {expected_row}"


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for name in actual.model.tables:
        assert_same_rows(actual.read(name), expected.read(name))


def local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def list_data_files(folder: str) -> set[Path]:
    return {file for file in local_path(folder).rglob("*.parquet") if file.is_file()}


def read_stored_strings(folder: str) -> set[str]:
    """Return all string values in the Parquet files under a folder, including files that no table references."""
    columns = (
        column
        for file in list_data_files(folder)
        for column in pq.ParquetFile(file).read().columns
    )
    return {
        value
        for column in columns
        for value in column.to_pylist()
        if isinstance(value, str)
    }


def failing(rows: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return rows.filter("IF(rand() < 2, raise_error('a task was lost'), true)")


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(
    spark: SparkSession, folder: Path, job: Callable[[], object]
) -> int:
    """Run a job with its event log written to the folder, and return the total shuffle records written."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in collect_task_metrics(spark, folder, job)
    )


def collect_task_metrics(
    spark: SparkSession, folder: Path, job: Callable[[], object]
) -> list[dict]:
    """Run a job with its event log written to the folder, and return the metrics of each task."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "job").open() as event_log:
        return [
            json.loads(line)["Task Metrics"]
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
