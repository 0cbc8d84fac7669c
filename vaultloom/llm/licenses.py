"""License notice detection using only built-in Spark functions.

1. Split texts into overlapping shingle windows, and templates into chunks short enough to fit in one window.
2. Drop windows that share no shingle with any template before computing signatures, as they cannot share a MinHash.
3. Retrieve candidate templates by joining the remaining windows to template chunks on their MinHash LSH bands.
4. Verify each candidate by shingle containment, comparing the shingles as strings.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.license_notices import NOTICES
from vaultloom.llm.runtime import repartition_small_input

SHINGLE_WORDS = 3
# Windows are two chunks long, with a stride of one chunk.
CHUNK_SHINGLES = 8
WINDOW_SHINGLES = 2 * CHUNK_SHINGLES
MAX_HASHES = 256
# Templates are broadcast with their LSH bands, which take up to 50 bytes per character.
MAX_TEMPLATE_CHARS = 2 << 20
WORD_BREAK = r"[^\p{L}\p{N}]+"


class Banding(NamedTuple):
    rows: int
    bands: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def min_jaccard_similarity(n_shingles: int, containment: float) -> float:
    """Return the minimum Jaccard similarity between a chunk and a window containing this fraction of its shingles."""
    n_shared = max(1, math.floor(containment * n_shingles))
    return n_shared / (WINDOW_SHINGLES + n_shingles - n_shared)


def choose_banding(similarity: float, probability: float) -> Banding:
    """Return the most selective banding in which sets of this similarity collide with at least this probability."""

    def banding_for_rows(rows: int) -> Banding:
        return Banding(
            rows, math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows)))
        )

    within_budget = [
        banding
        for rows in range(2, 9)
        if math.prod(banding := banding_for_rows(rows)) <= MAX_HASHES
    ]
    return max(within_budget, default=banding_for_rows(1))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = 0.8,
    probability: float = 0.9999,
) -> DataFrame:
    """Return each row's `doc_id`, its matching `licenses`, and the best match as `license` with its `containment`.

    `templates` maps each license to its notice texts. Matching ignores case and punctuation. If one span of the text
    contains the fraction `containment` of a template, that template is retrieved with at least the given
    `probability`. A match is dropped if a better one covers all its matched shingles, as happens with notices for
    different versions of a license.

    `licenses` is ordered by descending containment, then by name. Texts without a match, including null, empty and
    very short ones, get an empty list and nulls. Rows with the same id, including null, are treated as one document,
    and each gets that document's result. Other columns are ignored.
    """
    templates_df = _shingle_templates(docs.sparkSession, templates)
    bandings_by_size = [
        choose_banding(min_jaccard_similarity(n, containment), probability)
        for n in range(1, CHUNK_SHINGLES + 1)
    ]
    bandings = [
        max(b for b in bandings_by_size if b.rows == rows)
        for rows in sorted({b.rows for b in bandings_by_size})
    ]
    band_rows = F.element_at(
        F.lit([b.rows for b in bandings_by_size]), F.size("shingles")
    )
    chunks = _chunk_templates(templates_df).withColumn("rows", band_rows)
    template_bands = (
        _explode_lsh_bands(chunks, bandings, "template", "rows")
        .filter("band.rows = rows")
        .select("template", "band")
    )

    windows = _find_candidate_windows(
        repartition_small_input(docs),
        templates_df.select(F.explode_outer("shingles").alias("shingle")),
    )
    candidates = _explode_lsh_bands(windows, bandings, "doc_id").join(
        F.broadcast(template_bands.distinct()), "band"
    )
    doc_shingles = windows.select(
        "doc_id", F.explode_outer("shingles").alias("shingle")
    )
    template_shingles = templates_df.select(
        "template",
        "license",
        F.size("shingles").alias("size"),
        F.explode_outer("shingles").alias("shingle"),
    )
    shared_shingles = doc_shingles.join(
        F.broadcast(template_shingles), "shingle"
    ).alias("evidence")
    is_candidate = F.expr(
        "evidence.doc_id <=> retrieved.doc_id AND evidence.template = retrieved.template"
    )
    matches = (
        shared_shingles.join(
            candidates.select("doc_id", "template").distinct().alias("retrieved"),
            is_candidate,
            "left_semi",
        )
        .groupBy("doc_id", "template", "license", "size")
        .agg(F.collect_set("shingle").alias("found"))
        .withColumn("containment", F.size("found") / F.col("size"))
        .filter(F.col("containment") >= containment)
    )
    results = docs.select("doc_id").join(
        _aggregate_document_matches(matches), F.expr("doc_id <=> matched_id"), "left"
    )
    return results.select(
        "doc_id",
        F.coalesce(
            F.array_distinct("matches.license"), F.array().cast("array<string>")
        ).alias("licenses"),
        F.get("matches", 0)["license"].alias("license"),
        F.get("matches", 0)["containment"].alias("containment"),
    )


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), WORD_BREAK), "")


def _shingle_words(words_col: str, start: Column) -> list[Column]:
    return [F.get(words_col, start + offset) for offset in range(SHINGLE_WORDS)]


def _shingles(words_col: str) -> Column:
    starts = F.sequence(F.lit(0), F.size(words_col) - SHINGLE_WORDS)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", *_shingle_words(words_col, start))
    )


def _shingle_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per `template` with its `license`, ordered shingles (`in_order`) and distinct `shingles`."""
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    if not notices or sum(len(text) for _, text in notices) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"there must be templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    if too_short := [
        text
        for _, text in notices
        if len(regex.sub(WORD_BREAK, " ", text).split()) < SHINGLE_WORDS
    ]:
        raise ValueError(f"a template needs {SHINGLE_WORDS} words: {too_short[0]!r}")
    names, texts = (F.lit(list(column)) for column in zip(*notices))
    texts_df = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    tokenized = texts_df.select(
        "template",
        F.get(names, F.col("template")).alias("license"),
        _words("text").alias("words"),
    )
    return tokenized.withColumn("in_order", _shingles("words")).withColumn(
        "shingles", F.array_distinct("in_order")
    )


def _chunk_templates(templates_df: DataFrame) -> DataFrame:
    """Split each template into chunks. The last chunk overlaps the previous one to stay full length."""
    last_start = F.greatest(F.size("in_order") - CHUNK_SHINGLES, F.lit(0))
    starts = templates_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.size("in_order") - 1, F.lit(CHUNK_SHINGLES))),
    )
    chunk = F.slice("in_order", F.least("start", last_start) + 1, CHUNK_SHINGLES)
    return starts.select("template", F.array_distinct(chunk).alias("shingles"))


def _find_candidate_windows(docs: DataFrame, template_shingles: DataFrame) -> DataFrame:
    """Return the `shingles` of each distinct document window that contains at least one template `shingle`."""
    n_words = WINDOW_SHINGLES + SHINGLE_WORDS - 1
    max_start = F.greatest(F.size("words") - n_words + CHUNK_SHINGLES - 1, F.lit(0))
    starts = F.sequence(F.lit(0), max_start, F.lit(CHUNK_SHINGLES))
    # Avoid `slice`: inside a lambda, it would copy the whole word array for every window.
    windows = F.transform(
        starts,
        lambda start: F.array(
            *[F.get("words", start + offset) for offset in range(n_words)]
        ),
    )
    probes = (
        docs.select("doc_id", _words("text").alias("words"))
        .select("doc_id", F.explode_outer(windows).alias("window"))
        .withColumn("start", F.explode(F.lit(list(range(WINDOW_SHINGLES)))))
        .withColumn("hash", F.xxhash64(*_shingle_words("window", F.col("start"))))
    )
    template_hashes = template_shingles.select(
        F.xxhash64(F.split("shingle", " ")).alias("hash")
    )
    candidates = (
        probes.join(F.broadcast(template_hashes), "hash", "left_semi")
        .select("doc_id", "window")
        .distinct()
    )
    tokenized = candidates.withColumn("words", F.array_compact("window"))
    return tokenized.select("doc_id", _shingles("words").alias("shingles"))


def _explode_lsh_bands(
    shingle_sets: DataFrame, bandings: Sequence[Banding], *keep_cols: str
) -> DataFrame:
    """Return one row per LSH `band` of the MinHash signature of `shingles`."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(F.transform("hashes", lambda value: F.xxhash64(value, seed)))

    def build_bands(banding: Banding) -> Column:
        def hash_band(band_index: Column) -> Column:
            values = [
                F.get("signature", band_index * banding.rows + row)
                for row in range(banding.rows)
            ]
            return F.struct(
                F.lit(banding.rows).alias("rows"),
                F.xxhash64(band_index, *values).alias("hash"),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(banding.bands - 1)), hash_band)

    seeds = F.sequence(F.lit(0), F.lit(max(map(math.prod, bandings)) - 1))
    # Passing a value through `explode` stops the optimizer from recomputing it inside the next lambda.
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    hashed = shingle_sets.select(*keep_cols, F.explode(F.array(hashes)).alias("hashes"))
    signatures = hashed.select(
        *keep_cols, F.explode(F.array(F.transform(seeds, min_hash))).alias("signature")
    )
    return signatures.select(
        *keep_cols, F.explode(F.concat(*map(build_bands, bandings))).alias("band")
    )


def _aggregate_document_matches(matches: DataFrame) -> DataFrame:
    """Collect each document's `matches`, best first, dropping any subsumed by a match with higher containment."""

    def is_not_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            is_superset = F.size(F.array_except(match["found"], other["found"])) == 0
            return is_superset & (other["containment"] > match["containment"])

        return ~F.exists("matches", subsumes_match)

    entry = F.struct(
        (-F.col("containment")).alias("order"), "license", "containment", "found"
    )
    by_document = matches.groupBy(F.col("doc_id").alias("matched_id"))
    aggregated = by_document.agg(F.sort_array(F.collect_list(entry)).alias("matches"))
    return aggregated.withColumn("matches", F.filter("matches", is_not_subsumed))
