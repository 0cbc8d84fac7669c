"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory. Every stage except
the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.decontamination import drop_contaminated
from vaultloom.llm.documents import (
    nest_passthrough_columns,
    restore_passthrough_columns,
)
from vaultloom.llm.language import identify_language
from vaultloom.llm.passage_dedup import remove_repeated_passages
from vaultloom.llm.queries import language_model, packing_plan, read_table
from vaultloom.llm.runtime import run_stages
from vaultloom.llm.simhash import drop_near_duplicates

# The predicted language must be at least as likely as all others combined, and as likely as an unknown language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be classified as one of the corpus languages."""
    predictions_df = identify_language(
        nest_passthrough_columns(docs), language_model(docs)
    )
    return restore_passthrough_columns(
        predictions_df.filter(F.least("score", "familiarity") >= MIN_LANGUAGE_SCORE)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long duplicate passage from all but its first document, and drop documents this leaves blank."""
    deduplicated_df = remove_repeated_passages(nest_passthrough_columns(docs))
    is_shortened = F.col("n_removed_words") > 0
    filtered_df = deduplicated_df.filter(~is_shortened | F.col("text").rlike(r"(?U)\S"))
    n_chars = F.when(is_shortened, F.length("text")).otherwise(F.col("row.n_chars"))
    return restore_passthrough_columns(filtered_df, n_chars.alias("n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a sequence ID and offset."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to Parquet and read by the next."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)
