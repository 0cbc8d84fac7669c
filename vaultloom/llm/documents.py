"""Helpers for joining per-text results back to documents with arbitrary extra columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.joins import naming_none

# Join key for a text. The checksum distinguishes rows that have duplicate or null ids but different text.
TEXT_KEY = ["doc_id", "checksum"]
TEXT_KEY_SCHEMA = "doc_id long, checksum int"
# Sentinel for null ids, so that those rows sort last.
MAX_DOC_ID = 2**63 - 1


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `TEXT_KEY` and `text` from the rows with non-null text."""
    return docs.filter(F.col("text").isNotNull()).select(*_text_key_columns(), "text")


def join_text_results(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join keyed texts to narrow result rows. A shuffle hash join avoids sorting and spilling the texts."""
    return texts.join(results.hint("shuffle_hash"), TEXT_KEY)


def nest_and_join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join documents to their results, nesting each document in a `row` struct to avoid column name collisions."""
    joined, doc_columns = _left_join_results(docs, results)
    return joined.select(
        F.struct(*doc_columns.values()).alias("row"), *results.drop(*TEXT_KEY).columns
    )


def with_result_columns(
    docs: DataFrame, results: DataFrame, **result_columns: Column
) -> DataFrame:
    """Add columns derived from `results` to the documents, replacing any columns with the same names.

    Columns that are not read downstream, such as the text, are pruned before the shuffle.
    """
    joined, doc_columns = _left_join_results(docs, results)
    return joined.select(
        *(
            doc_columns
            | {name: column.alias(name) for name, column in result_columns.items()}
        ).values()
    )


def exclude_by_text_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join documents to the materialized `keys` on `TEXT_KEY`. Few texts are shuffled as long as few match."""
    return naming_none(
        docs.select(*_text_key_columns(), F.struct("*").alias("row")), keys
    ).select("row.*")


def group_by_text(df: DataFrame, output_column: str) -> DataFrame:
    """Collect each text's rows into the array `output_column`. Intended for row counts bounded by the text length."""
    value_columns = [column for column in df.columns if column not in TEXT_KEY]
    return (
        df.repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(F.struct(*value_columns)).alias(output_column))
    )


def flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a column built by `group_by_text` into each struct's parent row index and one array per field."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }
    return (
        np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
        ),
        fields,
    )


def take_text_keys(
    batch: pa.RecordBatch | pa.Table, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the batch's `TEXT_KEY` values at the given row indices."""
    return {name: batch[name].to_numpy()[row_indices] for name in TEXT_KEY}


def unpack_row_with_result(df: DataFrame, result: Column) -> DataFrame:
    """Flatten the `row` and `result` structs into columns. `result` fields replace `row` fields of the same name."""
    nested = df.select("row", result.alias("result"))
    columns = {
        name.lower(): F.col(struct_name).getField(name).alias(name)
        for struct_name in ("row", "result")
        for name in nested.schema[struct_name].dataType.names
    }
    return nested.select(*columns.values())


def nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in `row` so that operator results cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def restore_passthrough_columns(df: DataFrame, *updated_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_passthrough_columns`, using the current `text` and any updated columns."""
    return unpack_row_with_result(df, F.struct("text", *updated_columns))


def _left_join_results(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the join, with document columns temporarily renamed, and aliases to restore them, keyed by lowercase name."""
    original_names = {
        f"column_{index}": name for index, name in enumerate(docs.columns)
    }
    keyed_docs = docs.select(*_text_key_columns(), "*").toDF(*TEXT_KEY, *original_names)
    doc_columns = {
        name.lower(): F.col(temp_name).alias(name)
        for temp_name, name in original_names.items()
    }
    return keyed_docs.join(results.hint("shuffle_hash"), TEXT_KEY, "left"), doc_columns


def _text_key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc_id"),
        F.hash("text").alias("checksum"),
    ]
