"""CSV sources.

External files have one record per line and varying headers. They are first split into numbered lines
(`file_id`, `load_ts`, `header`, `line_no`, `line`) and then parsed, so a malformed line can be identified
and never affects the next one. Exports with a fixed header use Spark's built-in CSV reader.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultloom.functions.csv_fields import field_text, split_fields, typed
from vaultloom.functions.instants import timestamp_literal, is_in_timestamps
from vaultloom.model import Field, Source
from vaultloom.operators.joins import union_all
from vaultloom.sources.extracts import FILE_TABLE, build_extract_schema, read_file_table
from vaultloom.sources.filesystem import Folder

# Large files are split into chunks of this many lines so they can be parsed in parallel.
LINES_PER_RUN = 2000
MAX_COLUMNS = 4000

_BYTE_ORDER_MARK = "\ufeff"
_INCONSISTENT_SPLITS_MESSAGE = "two scans split a file differently; set spark.sql.files.minPartitionNum and run again"

# Spark CSV reader and writer options for RFC 4180, with whitespace trimming disabled.
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvDelivery:
    """CSV files from a file table DataFrame, a folder's file table or, if it has none, a recursive folder scan.

    Sources listed in `loads` are restricted to files with the given load timestamps.
    """

    spark: SparkSession
    origin: str | DataFrame
    loads: Mapping[str, Collection[datetime]] = field(default_factory=dict)

    def listing(self, sources: Sequence[Source]) -> DataFrame:
        """List each file's `source_name`, `load_ts` and unique `file` identifier without opening it."""
        if self._table is not None:
            return self._chosen(self._table, sources).selectExpr(
                "source_name", "load_ts", "string(file_id) AS file"
            )
        source_names = ",".join(source.record_source for source in sources)
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{{{source_names}}}.csv"
        )
        files_df = reader.load(self.origin, "binaryFile").select(
            F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("source_name"),
            _derive_load_ts().alias("load_ts"),
            F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime")).alias(
                "file"
            ),
        )
        return self._chosen(files_df, sources)

    def headers(self, sources: Sequence[Source]) -> dict[Source, set[str]]:
        """Return the column names in each source's files, including header-only files."""
        if self._table is not None:
            files_df = with_header(self._chosen(self._table, sources))
        else:
            files_df = union_all(
                _read_folder_headers(self.spark, self.origin, s, self._since(s))
                for s in sources
            )
        rows = (
            files_df.select("source_name", F.explode("header"))
            .distinct()
            .orderBy("source_name")
            .take(MAX_COLUMNS + 1)
        )
        if len(rows) > MAX_COLUMNS:
            raise ValueError(f"the files have more than {MAX_COLUMNS} column names")
        return {
            source: {
                col for source_name, col in rows if source_name == source.record_source
            }
            for source in sources
        }

    def lines(self, source: Source) -> DataFrame:
        """Return the data lines of a source."""
        if self._table is not None:
            return extract_file_table_lines(self._chosen(self._table, [source]))
        return read_folder_lines(
            self.spark, self.origin, source, self._since(source)
        ).filter(self._has_load(source))

    @cached_property
    def _table(self) -> DataFrame | None:
        if not isinstance(self.origin, str):
            return self.origin
        has_table = Folder(self.spark, self.origin).has(f"{FILE_TABLE}.parquet")
        return read_file_table(self.spark, self.origin) if has_table else None

    def _since(self, source: Source) -> datetime:
        return min(self.loads.get(source.record_source, ()), default=datetime.min)

    def _has_load(self, source: Source) -> Column:
        source_name = source.record_source
        return (
            is_in_timestamps("load_ts", self.loads[source_name])
            if source_name in self.loads
            else F.lit(True)
        )

    def _chosen(self, files_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
        predicates = [
            (F.col("source_name") == source.record_source) & self._has_load(source)
            for source in sources
        ]
        return files_df.filter(reduce(or_, predicates))


def filter_files_by_source(files_df: DataFrame, *sources: Source) -> DataFrame:
    """Filter a file table to the given sources."""
    return files_df.filter(
        F.col("source_name").isin([source.record_source for source in sources])
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Drop empty files and add a `header` array of the column names in each file's first line."""
    first_line = F.substring_index(F.substring_index("file_text", "\r\n", 1), "\n", 1)
    header = F.split(F.regexp_replace(first_line, rf"\A{_BYTE_ORDER_MARK}", ""), ",")
    return files_df.filter(~F.col("file_text").isin("", _BYTE_ORDER_MARK)).withColumn(
        "header", header
    )


def extract_file_table_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file in a file table into numbered data lines."""
    raw_lines = F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
    lines_df = with_header(files_df).select(
        "file_id", "load_ts", "header", F.posexplode(raw_lines).alias("line_no", "line")
    )
    data_lines_df = _filter_data_lines(
        lines_df.withColumn("line_no", F.col("line_no") + 1)
    )
    return data_lines_df.repartition(
        "file_id", F.floor(F.col("line_no") / LINES_PER_RUN)
    )


def read_folder_lines(
    spark: SparkSession, folder: str, source: Source, since: datetime = datetime.min
) -> DataFrame:
    """Read the data lines of every `<record source>.csv` file in a folder tree. Files can be of any size.

    A file's `load_ts` is the date in its parent folder's name (yyyy-MM-dd), falling back to its modification
    time. Files with a `load_ts` before `since` are not opened. `file_id` ranks the files within a load by
    modification time.
    """
    text_df = _read_folder_text(spark, folder, source, since)
    file_window = Window.partitionBy("path").orderBy("split")
    splits_df = (
        text_df.groupBy("path", "split", "modified")
        .agg(
            F.count("*").alias("n_lines"),
            F.min_by("line", "position").alias("first_line"),
        )
        .withColumn("load_ts", _derive_load_ts("path", "modified"))
        .select(
            "path",
            "split",
            "load_ts",
            F.dense_rank()
            .over(Window.partitionBy("load_ts").orderBy("modified", "path"))
            .alias("file_no"),
            F.split(F.first("first_line").over(file_window), ",").alias("header"),
            (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias("n_before"),
        )
    )
    line_offset = F.coalesce("n_before", F.raise_error(_INCONSISTENT_SPLITS_MESSAGE))
    line_no = line_offset + F.row_number().over(
        Window.partitionBy("path", "split").orderBy("position")
    )
    lines_df = text_df.join(splits_df, ["path", "split"], "left").withColumns(
        {"file_id": F.col("file_no").cast("bigint"), "line_no": line_no.cast("int")}
    )
    return _filter_data_lines(lines_df)


def parse_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each line into a typed row, with its first `problem` and the `column_name` of any invalid value.

    Columns are resolved by header name and are null if missing from a file. All values of an invalid line
    are set to null, because a name could end up in an ID column and bypass masking.
    """
    text_columns = {field: f"_text_{index}" for index, field in enumerate(fields)}

    def get_raw_value(field: Field) -> Column:
        return F.when(
            F.col("_aligned"),
            F.get(
                "_fields", (F.array_position("header", field.header) - 1).cast("int")
            ),
        )

    cast_errors = [
        F.when(F.isnotnull(text_columns[f]) & F.isnull(f.name), f.header)
        for f in fields
        if f.type != "string"
    ]
    problem = (
        F.when(F.isnull("_fields"), "bad_quoting")
        .when(~F.col("_aligned"), "field_count")
        .when(F.isnotnull("column_name"), "bad_value")
    )
    parsed_df = (
        lines_df.withColumn("_fields", split_fields(F.col("line")))
        .withColumn("_aligned", F.array_size("_fields") == F.array_size("header"))
        .withColumns(
            {column: get_raw_value(field) for field, column in text_columns.items()}
        )
        .withColumns(
            {column: field_text(F.col(column)) for column in text_columns.values()}
        )
        .withColumns(
            {
                field.name: typed(F.col(column), field.type)
                for field, column in text_columns.items()
            }
        )
        .withColumn("column_name", F.coalesce(*cast_errors, F.lit(None).cast("string")))
        .withColumn("problem", problem)
    )
    values = [
        F.when(F.isnull("problem"), F.col(field.name)).alias(field.name)
        for field in fields
    ]
    # The generator blocks predicate pushdown, so downstream filters do not make Spark parse a line twice.
    record = F.inline(F.array(F.struct(*values, "problem", "column_name")))
    return parsed_df.select("file_id", "line_no", "load_ts", record)


def write_export(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder in a format that round-trips through `read_export`."""
    df.write.options(**_EXPORT_OPTIONS, quoteAll=True).csv(folder)


def read_export(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source's extracts from CSV files with the declared header. Multiline values are supported.

    Records that do not match the schema are flagged in `problem` and have their business columns set to null.
    """
    reader = spark.read.schema(f"{build_extract_schema(source)}, _malformed string")
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "_malformed",
    }
    is_valid = F.col("_malformed").isNull()
    columns = {name: F.when(is_valid, F.col(name)) for name in source.columns}
    columns |= {
        "problem": F.when(~is_valid, "malformed"),
        "column_name": F.lit(None).cast("string"),
    }
    return (
        reader.options(**_EXPORT_OPTIONS, **options)
        .csv(folder)
        .withColumns(columns)
        .drop("_malformed")
    )


def _read_folder_text(
    spark: SparkSession, folder: str, source: Source, since: datetime
) -> DataFrame:
    reader = spark.read.options(
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"{source.record_source}.csv",
    )
    recent_df = reader.text(folder).filter(
        _derive_load_ts() >= timestamp_literal(since)
    )
    return recent_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
            "split"
        ),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _read_folder_headers(
    spark: SparkSession, folder: str, source: Source, since: datetime
) -> DataFrame:
    first_splits_df = _read_folder_text(spark, folder, source, since).filter(
        "split.file_block_start = 0"
    )
    headers_df = first_splits_df.groupBy("path").agg(
        F.split(F.min_by("line", "position"), ",").alias("header")
    )
    return headers_df.withColumn("source_name", F.lit(source.record_source))


def _derive_load_ts(
    path_col: str = "_metadata.file_path",
    mtime_col: str = "_metadata.file_modification_time",
) -> Column:
    folder_date = typed(F.regexp_extract(path_col, r"([^/]*)/[^/]*\z", 1), "date").cast(
        "timestamp_ntz"
    )
    mtime_utc = F.expr(
        f"timestampadd(MICROSECOND, unix_micros({mtime_col}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.coalesce(folder_date, mtime_utc)


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no > 1 AND line != ''").select(
        "file_id", "load_ts", "header", "line_no", "line"
    )
