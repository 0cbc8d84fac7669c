"""Readers for the typed inputs in a delivery folder, each a Parquet file or folder named `<table>.parquet`.

Schemas are explicit, so reads trigger no Spark job and streams can be opened before their first file exists.
"""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.model import Source

FILE_TABLE = "extract_files"
FILE_SCHEMA = "file_id bigint, source_name string, load_ts timestamp_ntz, file_path string, file_text string"
REQUEST_TABLE = "privacy_requests"
REQUEST_SCHEMA = "request_id bigint, customer_id string, requested_at timestamp_ntz, request_kind string"
DATE_TABLE = "reference_dates"
DATE_SCHEMA = "ref_ts timestamp_ntz, occasion string"

# A backlog is processed in micro-batches of this many input bytes per cluster core.
MICRO_BATCH_BYTES_PER_CORE = 1 << 30


def read_extracts(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all raw extract rows for a source, without cleaning or masking."""
    return _read_table(
        spark, folder, get_extract_table_name(source), build_extract_schema(source)
    )


def read_file_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file table, which stores one CSV file per row."""
    return _read_table(spark, folder, FILE_TABLE, FILE_SCHEMA)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read customer privacy requests."""
    return _read_table(spark, folder, REQUEST_TABLE, REQUEST_SCHEMA)


def read_reference_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reference timestamps for point-in-time tables."""
    return _read_table(spark, folder, DATE_TABLE, DATE_SCHEMA)


def stream_extracts(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Stream a source's extract rows as new files arrive."""
    return _stream_table(
        spark, folder, get_extract_table_name(source), build_extract_schema(source)
    )


def stream_file_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the file table, which stores one CSV file per row."""
    return _stream_table(spark, folder, FILE_TABLE, FILE_SCHEMA)


def stream_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream privacy requests as they arrive."""
    return _stream_table(spark, folder, REQUEST_TABLE, REQUEST_SCHEMA)


def get_extract_table_name(source: Source) -> str:
    return f"{source.entity.name}_extracts"


def build_extract_schema(source: Source) -> str:
    """Build the DDL schema: `row_id` orders a load's rows, `load_ts` is extraction time, `arrived_at` arrival time."""
    business_ddl = ", ".join(f"{field.name} {field.type}" for field in source.fields)
    return f"row_id bigint, load_ts timestamp_ntz, arrived_at timestamp_ntz, {business_ddl}"


def _read_table(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def _stream_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    max_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file source requires a folder or a glob; the braces form a glob that also matches a single file.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(f"{folder}/{{{table}.parquet}}")
    )
