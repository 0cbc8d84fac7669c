"""Predefined corpus jobs. Each applies one operator with production settings to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.decontamination import flag_contamination
from vaultloom.llm.extraction import extract_main_text
from vaultloom.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from vaultloom.llm.licenses import scan_licenses
from vaultloom.llm.neighbours import nearest_neighbours
from vaultloom.llm.packing import pack_pieces, tokenize_into_pieces
from vaultloom.llm.passage_dedup import remove_repeated_passages
from vaultloom.llm.simhash import near_duplicate_groups
from vaultloom.llm.suffix_dedup import remove_repeated_bytes
from vaultloom.llm.tokens import get_vocabulary_path

# File names relative to TOKENIZER_DIR.
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token training sequences."""
    return packing_plan(read_table(spark, sf_dir, "documents"))


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=400
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have an exact or near duplicate in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(documents, read_table(spark, sf_dir, "benchmark"))
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_language(
        documents.select("doc_id", "text"), language_model(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "familiarity"
    )


def language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents, excluding the held-out split."""
    return train_language_model(
        documents.filter(~_is_held_out()), get_vocabulary_path(LANGUAGE_VOCABULARY)
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = tokenize_into_pieces(
        documents,
        get_vocabulary_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        wordwise=True,
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
