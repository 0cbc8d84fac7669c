"""Read and write WARC files, and extract metadata and plain text from response records.

Records are converted in the partition that reads them, so no shuffle is needed.
"""

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vaultloom.llm import warc_format
from vaultloom.llm.dom import parse_page
from vaultloom.llm.runtime import ship_library
from vaultloom.llm.warc_format import MalformedRecordError, Message
from vaultloom.sources.filesystem import Folder

HTML_TYPES = ("text/html", "application/xhtml+xml")
# A task flushes a batch once its buffered records reach this size.
BATCH_BYTES = 8 << 20

# File extension and record terminator for each compression type.
_SUFFIXES_BY_COMPRESSION = {
    "gzip": (".warc.gz", b"\0"),
    "none": (".warc", warc_format.RECORD_END),
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
)
_DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_is_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its file `path` and `position` in the file.

    A task loads a whole file as stored, subject to Spark's 2 GB limit. Corrupt sections become separate records.
    """
    ship_library(spark)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        )
        rows = (
            {"path": file_path.as_py(), "position": position, "record": record}
            for file_path, content in files
            for position, record in enumerate(
                warc_format.split_records(content.as_py())
            )
        )
        return _iter_record_batches(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, one `.warc.gz` file per partition (`.warc` with `none`).

    Records are compressed individually so that readers can seek to any record.
    """
    if compression not in _SUFFIXES_BY_COMPRESSION:
        raise ValueError(
            f"compression must be one of {sorted(_SUFFIXES_BY_COMPRESSION)}"
        )
    extension, terminator = _SUFFIXES_BY_COMPRESSION[compression]
    output_records = records.where(F.col("record").isNotNull()).selectExpr(
        "binary(record) AS record"
    )
    if compression == "gzip":
        ship_library(records.sparkSession)
        output_records = output_records.select(
            F.arrow_udf(_compress_gzip_members, "binary")("record").alias("record")
        )
    # Spark's text writer appends a separator to every value, so strip each record's own terminator first.
    trim_length = F.when(
        F.substring("record", -len(terminator), len(terminator)) == F.lit(terminator),
        len(terminator),
    ).otherwise(0)
    lines = output_records.select(
        F.substring("record", 1, F.length("record") - trim_length).cast("string")
    )
    lines.write.text(output_dir, compression="none", lineSep=terminator.decode())
    output_folder = Folder(records.sparkSession, output_dir)
    for name in output_folder.matching("part-*.txt"):
        output_folder.rename(name, name.removesuffix(".txt") + extension)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a `metadata` record for each response in the `record` column, plus a `conversion` record if it has text.

    The metadata is JSON containing the response's WARC and HTTP headers in their original order, its digests, title
    and links, and the conversion record's id. The conversion contains the page's visible text. Both reference the
    response in WARC-Refers-To, reuse its date and derive their ids from it, so reruns and duplicate rows produce
    byte-identical output.

    Each output row contains the complete new `record` and its main fields. Source digests are copied from the
    headers, or computed if missing. `source_is_intact` indicates whether the declared digests match the content, and
    is null if there are none. Non-response records are skipped. A null or malformed record produces one row with only
    `problem` set. If a response's content is unreadable, `problem` is set on its metadata row. Other input columns
    are ignored.
    """
    ship_library(records.sparkSession)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (record.as_py() for batch in batches for record in batch["record"])
        return _iter_record_batches(
            (row for source in sources for row in build_record_derivatives(source)),
            _DERIVATIVE_SCHEMA,
        )

    return records.selectExpr("binary(record) AS record").mapInArrow(
        convert_batches, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def build_record_derivatives(record: bytes | None) -> list[dict]:
    """Return the `build_derivatives` output rows for a single record."""
    try:
        source = warc_format.parse_record(record)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [{"problem": "the response has no WARC-Record-ID"}]

    metadata: dict = {"warc_fields": source.fields}
    payload = source.body
    text = None
    error_message = None
    try:
        response = warc_format.parse_response(source.body)
        metadata |= {"http_status": response.first_line, "http_fields": response.fields}
        payload = warc_format.extract_payload(response)
        text, page_metadata = _extract_content(response, payload)
        metadata |= page_metadata
    except MalformedRecordError as error:
        error_message = str(error)

    provenance = _extract_provenance(source, payload)
    conversions = (
        []
        if text is None
        else [
            _build_derivative_row(
                "conversion", "text/plain; charset=utf-8", text, provenance
            )
        ]
    )
    metadata |= {
        "block_digest": provenance["source_block_digest"],
        "payload_digest": provenance["source_payload_digest"],
        "payload_length": len(payload),
        "conversion_id": conversions[0]["record_id"] if conversions else None,
    }
    metadata_row = _build_derivative_row(
        "metadata",
        "application/json",
        json.dumps(metadata),
        provenance,
        metadata["conversion_id"],
    )
    return [metadata_row | {"problem": error_message}, *conversions]


def _extract_content(response: Message, payload: bytes) -> tuple[str | None, dict]:
    """Return a response's text, if any, and its page metadata. Assume HTML if Content-Type is missing."""
    media_type = (
        (response.get("Content-Type") or HTML_TYPES[0])
        .partition(";")[0]
        .strip()
        .lower()
    )
    if media_type in HTML_TYPES:
        page = parse_page(warc_format.decode_text(response, payload))
        return "\n".join(block.text for block in page.blocks), {
            "title": page.title,
            "links": page.links,
        }
    return (
        warc_format.decode_text(response, payload)
        if media_type == "text/plain"
        else None
    ), {}


def _extract_provenance(source: Message, payload: bytes) -> dict:
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        warc_format.digest_matches(block_digest, source.body),
        warc_format.digest_matches(payload_digest, payload),
    }
    return {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "date": source.get("WARC-Date"),
        "source_block_digest": block_digest or warc_format.compute_digest(source.body),
        "source_payload_digest": payload_digest or warc_format.compute_digest(payload),
        "source_is_intact": (
            None if digest_checks == {None} else False not in digest_checks
        ),
    }


def _build_derivative_row(
    warc_type: str,
    media_type: str,
    content: str,
    provenance: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    uuid_name = (
        f"{provenance['refers_to']} {provenance['source_block_digest']} {warc_type}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    digest = warc_format.compute_digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest,
        "Content-Type": media_type,
    }
    record = warc_format.format_record(fields, block)
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
        "record": record,
    }


def _compress_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record so that it ends in a zero byte. Records of 16 MB or more need a trailing empty gzip member."""
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in records
    )
    return pa.array(
        [
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        ],
        pa.binary(),
    )


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record") or b"") + 100
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
