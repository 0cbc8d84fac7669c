"""Queries that ingest typed extracts and CSV files into raw tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.hashing import to_canonical_string
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.measures import total
from vaultloom.model import Source
from vaultloom.operators.joins import union_all
from vaultloom.operators.staging import NULL_KEY, get_rejected_rows, stage
from vaultloom.plans.ingest import (
    ingest,
    ingest_files,
    ingest_inferred,
    overwrite,
    upsert,
)
from vaultloom.plans.warehouse import Warehouse
from vaultloom.queries.deliveries import read_deliveries, split_deliveries_at
from vaultloom.session import map_concurrently
from vaultloom.shop import AUDIT_DATE, CUSTOMERS, PRODUCTS, RETURNS, SOURCES
from vaultloom.sources.csv_columns import infer_types
from vaultloom.sources.csv_files import (
    filter_files_by_source,
    extract_file_table_lines,
    parse_lines,
    with_header,
)
from vaultloom.sources.extracts import read_extracts, read_file_table

AUDIT_COLUMNS = ("load_ts AS ingestion_time", "record_source")
FIRST_UPSERT_CUTOFF = datetime(2025, 9, 20)
PREVIEW_ROWS = 5
# Ingestion with schema inference needs only each source's key and masking rules, specified by CSV header name.
KEY_HEADERS = {source.record_source: source.fields[0].header for source in SOURCES}
HEADER_MASKS = {"customer": {"CustomerName": "redact", "Email": "hash"}}


def ingest_step(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all CSV files into masked, clustered raw tables, quarantine invalid rows, and return counts per load."""
    warehouse = Warehouse.in_scratch(spark, *SOURCES)
    ingest_files(warehouse, folder)

    def count_stored_rows(source: Source) -> DataFrame:
        group_columns = (F.col("record_source").alias("source_name"), "load_ts")
        has_null_key = F.col("problem") == NULL_KEY
        raw_by_load = warehouse.read(source).groupBy(*group_columns)
        quarantine_by_load = warehouse.quarantine(source).read().groupBy(*group_columns)
        return union_all(
            [
                raw_by_load.agg(
                    F.count("*").alias("n_raw"),
                    F.count_distinct(*source.key).alias("n_keys"),
                ),
                quarantine_by_load.agg(
                    F.count_if(has_null_key).alias("n_keyless"),
                    F.count_if(~has_null_key).alias("n_malformed"),
                ),
            ]
        )

    files_df = filter_files_by_source(
        read_file_table(spark, folder), *SOURCES
    ).selectExpr("source_name", "load_ts", "1 AS n_files")
    metric_columns = ("n_files", "n_raw", "n_keyless", "n_malformed", "n_keys")
    counts_df = union_all([files_df, *map(count_stored_rows, SOURCES)])
    return counts_df.groupBy("source_name", "load_ts").agg(
        *[total(name).alias(name) for name in metric_columns]
    )


def ingest_customers_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the raw customer table, redacting names and hashing emails before the first write."""
    warehouse = Warehouse.in_scratch(spark, CUSTOMERS)
    ingest(warehouse, read_deliveries(warehouse, folder))
    return read_raw_table(warehouse, CUSTOMERS)


def ingest_products_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw product table with the latest full extract and return it. The prior version stays readable."""
    warehouse = Warehouse.in_scratch(spark, PRODUCTS)
    extracts_df = read_extracts(spark, folder, PRODUCTS)
    latest_loads = (
        extracts_df.select("load_ts").distinct().orderBy(F.desc("load_ts")).take(2)
    )
    snapshot_dfs = [
        extracts_df.filter(F.col("load_ts") == timestamp_literal(load["load_ts"]))
        for load in reversed(latest_loads)
    ]
    for snapshot_df in snapshot_dfs or [extracts_df]:
        ingest(warehouse, {PRODUCTS: snapshot_df}, overwrite)
    return read_raw_table(warehouse, PRODUCTS)


def ingest_returns_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert returns in two batches split by arrival time. Late rows from older loads never overwrite newer ones."""
    warehouse = Warehouse.in_scratch(spark, RETURNS)
    for batch in split_deliveries_at(
        read_deliveries(warehouse, folder), FIRST_UPSERT_CUTOFF, by="arrived_at"
    ):
        ingest(warehouse, batch, upsert)
    return read_raw_table(warehouse, RETURNS).drop("row_id")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masked rows from all four sources that were quarantined for a missing business key."""
    return _load_quarantine_only(
        spark, partial(read_extracts, spark, folder)
    ).selectExpr(
        "record_source",
        "row_id",
        "load_ts AS ingestion_time",
        "order_id",
        "customer_id",
        "product_id",
        *CUSTOMERS.attributes,
        *PRODUCTS.attributes,
        "order_date",
        "quantity",
        "return_date",
        "refund_amount",
        "reason",
    )


def raw_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five arbitrary rows from each raw table as a spot check after ingestion."""
    warehouse = Warehouse.in_scratch(spark, *SOURCES)
    ingest(warehouse, read_deliveries(warehouse, folder))
    return union_all(
        read_raw_table(warehouse, source)
        .select(
            "record_source",
            "row_id",
            F.col(*source.key).alias("business_key"),
            "ingestion_time",
        )
        .limit(PREVIEW_ROWS)
        for source in SOURCES
    )


def csv_read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of all returns files into typed rows, regardless of column order or line endings."""
    lines_df = _parse_source_lines(spark, folder, RETURNS)
    return lines_df.filter("problem IS NULL").select(
        "file_id", "line_no", *RETURNS.columns
    )


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected CSV line and its rejection reason from the quarantine tables."""
    rejected_df = _load_quarantine_only(
        spark, partial(_parse_source_lines, spark, folder)
    )
    return rejected_df.selectExpr(
        "file_id", "line_no", "record_source AS source_name", "problem", "column_name"
    )


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all of its values and flag drift from the declared schema."""
    declared_type = F.coalesce(
        *[
            F.when(
                (F.col("source_name") == source.record_source)
                & (F.col("column_name") == field.header),
                field.type,
            )
            for source in SOURCES
            for field in source.fields
        ]
    )
    return (
        infer_types(filter_files_by_source(read_file_table(spark, folder), *SOURCES))
        .withColumn("declared_type", declared_type)
        .withColumn("drifted", F.expr("NOT declared_type <=> inferred_type"))
        .drop("source_name")
    )


def csv_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customer table after later files add the loyalty columns, which are null for older rows."""
    warehouse = Warehouse.in_scratch(spark, CUSTOMERS)
    for batch in split_deliveries_at(
        {CUSTOMERS: filter_files_by_source(read_file_table(spark, folder), CUSTOMERS)},
        AUDIT_DATE,
    ):
        ingest_files(warehouse, batch[CUSTOMERS])
    raw_df = warehouse.read(CUSTOMERS)
    loyalty_columns = [
        name if name in raw_df.columns else F.lit(None).cast("string").alias(name)
        for name in ("loyalty_tier", "loyalty_points")
    ]
    return raw_df.select("file_id", "line_no", *CUSTOMERS.columns, *loyalty_columns)


def ingest_inferred_source(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV sources with inferred schemas and profile each column of the resulting raw tables."""
    warehouse = Warehouse.in_scratch(spark)

    def profile_columns(source: Source) -> DataFrame:
        raw_df = warehouse.read(source)
        types_by_header = {
            field.header: raw_df.schema[field.name].dataType for field in source.fields
        }
        column_structs = [
            F.struct(
                F.lit(field.header).alias("column_name"),
                F.lit(types_by_header[field.header].simpleString()).alias(
                    "stored_type"
                ),
                to_canonical_string(field.name, types_by_header[field.header]).alias(
                    "value"
                ),
            )
            for field in source.fields
        ]
        # Add a placeholder row of nulls, excluded from the counts, so that an empty table still reports its columns.
        padded_df = union_all(
            [
                raw_df.withColumn("is_row", F.lit(True)),
                spark.sql("SELECT false AS is_row"),
            ]
        )
        unpivoted_df = padded_df.select(
            F.lit(source.record_source).alias("source_name"),
            "is_row",
            F.inline(F.array(*column_structs)),
        )
        stats_df = unpivoted_df.groupBy(
            "source_name", "column_name", "stored_type"
        ).agg(
            F.count_if("is_row").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.count_distinct("value").alias("n_distinct"),
        )
        return stats_df.withColumn(
            "n_quarantined",
            warehouse.quarantine(source).read().agg(F.count("*")).scalar(),
        )

    sources = ingest_inferred(warehouse, folder, KEY_HEADERS, HEADER_MASKS)
    headers_df = with_header(read_file_table(spark, folder)).select(
        "source_name", F.explode("header").alias("column_name")
    )
    return union_all(map(profile_columns, sources)).join(
        headers_df.distinct(), ["source_name", "column_name"], "left_semi"
    )


def read_raw_table(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read a raw table loaded from typed extracts, including its audit columns."""
    return warehouse.read(source).selectExpr("row_id", *source.columns, *AUDIT_COLUMNS)


def _parse_source_lines(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    return parse_lines(
        extract_file_table_lines(
            filter_files_by_source(read_file_table(spark, folder), source)
        ),
        source.fields,
    )


def _load_quarantine_only(
    spark: SparkSession, read_source: Callable[[Source], DataFrame]
) -> DataFrame:
    """Quarantine each source's rejected rows and return their union, without loading the valid rows."""
    warehouse = Warehouse.in_scratch(spark, *SOURCES)

    def quarantine_rejected_rows(source: Source) -> DataFrame:
        quarantine = warehouse.quarantine(source)
        quarantine.overwrite(
            get_rejected_rows(stage(read_source(source), source), source).hint(
                "rebalance"
            )
        )
        return quarantine.read()

    return union_all(map_concurrently(spark, quarantine_rejected_rows, SOURCES))
