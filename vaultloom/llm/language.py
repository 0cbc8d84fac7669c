"""Language identification using unigram models over a shared, fixed vocabulary.

Each language has its own distribution over the same subword pieces. A text's likelihood is summed over all of its
segmentations with the forward algorithm. Pieces never cross word boundaries, so the likelihood factorizes over words.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.documents import unpack_row_with_result
from vaultloom.llm.lattice import Lattice, Vocabulary
from vaultloom.llm.runtime import ship_library
from vaultloom.llm.words import (
    LETTERS,
    WordCache,
    WordSpans,
    fold_case,
    to_flat_bytes,
    split_batches_by_size,
    split_words,
    iter_text_chunks,
)
from vaultloom.session import get_shuffle_partitions

UNDETERMINED = "und"
# Exceeding this many distinct labels is treated as an input error. The limit bounds the size of the broadcast model.
MAX_LANGUAGES = 1000
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 1e-3
# Per-task limits on the number of cached (word, language) scores and on the scoring batch size (bytes * languages).
SCORE_CACHE_SIZE = 1 << 22
SCORING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram probabilities with one row per piece and one column per language. Languages are sorted alphabetically."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_file: str,
    texts_per_language: int = 2000,
    n_iterations: int = 5,
) -> LanguageModel:
    """Fit per-language piece probabilities on the `text` and `lang` columns using expectation maximisation (EM).

    `vocabulary_file` is a SentencePiece model; only its pieces are used. Languages with more than `texts_per_language`
    texts are downsampled to roughly that many by hashing the text. Rows with a null text or label are dropped, and
    texts are deduplicated. Empty input yields a model with no languages.
    """
    spark = labelled_docs.sparkSession
    ship_library(spark)
    vocabulary = Vocabulary.from_sentencepiece(vocabulary_file)
    examples = labelled_docs.select("lang", "text").dropna()
    language_counts = (
        examples.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not language_counts:
        return LanguageModel(vocabulary, [], np.zeros((len(vocabulary.lengths), 0)))

    def fit_language(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        probabilities = _fit_piece_probabilities(
            _count_words(texts), vocabulary, n_iterations
        )
        return pa.table(
            {"lang": [key[0].as_py()], "probabilities": [probabilities.tobytes()]}
        )

    n_texts = F.create_map(*[F.lit(value) for row in language_counts for value in row])[
        F.col("lang")
    ]
    sample = examples.filter(
        F.pmod(F.xxhash64("text"), n_texts) < texts_per_language
    ).distinct()
    by_language = sample.repartition(
        max(get_shuffle_partitions(spark), 8 * len(language_counts)), "lang"
    ).groupBy("lang")
    fitted_models = dict(
        sorted(
            by_language.applyInArrow(
                fit_language, "lang string, probabilities binary"
            ).collect()
        )
    )
    probabilities = np.frombuffer(b"".join(fitted_models.values())).reshape(
        len(fitted_models), len(vocabulary.lengths)
    )
    return LanguageModel(vocabulary, list(fitted_models), probabilities.T.copy())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, and its posterior probability as `score`.

    `score` is normalized over the trained languages only. `familiarity` is the probability that the text is in the
    predicted language rather than an unknown one, modelled as a uniform distribution over pieces.

    The output columns replace input columns with the same names, and only `text` is read. Languages have a uniform
    prior, and ties are broken alphabetically. Text that is null or has no letters is labelled `und` with score and
    familiarity 0, as is all text if the model has no languages.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, familiarity: double>")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Predictor(broadcast_model.value), text_batches)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream filter on its result.
    return unpack_row_with_result(
        docs.select(F.struct("*").alias("row")),
        predict.asNondeterministic()("row.text"),
    )


class Predictor:
    """Applies a model to batches of texts, caching scores so that each distinct word is scored only once."""

    def __init__(self, model: LanguageModel) -> None:
        self._vocabulary = model.vocabulary
        self._n_languages = len(model.languages)
        self._probabilities = np.column_stack(
            [model.probabilities, _uniform_probabilities(model.vocabulary)]
        )
        self._labels = pa.array([*model.languages, UNDETERMINED])
        self._word_scores = (
            WordCache(self._score, SCORE_CACHE_SIZE // self._n_languages)
            if model.languages
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        label_indices, (scores, familiarities) = np.full(
            len(texts), self._n_languages
        ), np.zeros((2, len(texts)))
        for chunk in (
            iter_text_chunks(texts, SCORING_BATCH_BYTES // self._n_languages)
            if self._n_languages
            else ()
        ):
            words = _words(texts[chunk])
            rows_with_words = np.flatnonzero(words.counts)
            word_log_probs = (
                self._word_scores(words)
                .flatten()
                .to_numpy()
                .reshape(-1, self._n_languages + 1)
            )
            text_log_probs = np.add.reduceat(
                word_log_probs, words.text_offsets[rows_with_words], axis=0
            )
            row_indices = chunk.start + rows_with_words
            known_log_probs = text_log_probs[:, :-1]
            unknown_log_probs = text_log_probs[:, -1]
            label_indices[row_indices], max_log_probs = known_log_probs.argmax(
                axis=1
            ), known_log_probs.max(axis=1)
            scores[row_indices] = 1 / np.exp(
                known_log_probs - max_log_probs[:, None]
            ).sum(axis=1)
            familiarities[row_indices] = np.exp(
                -np.logaddexp(0, unknown_log_probs - max_log_probs)
            )
        columns = [self._labels.take(label_indices), scores, familiarities]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "familiarity"]
        )

    def _score(self, words: pa.Array) -> pa.FixedSizeListArray:
        log_probs = Lattice(words, self._vocabulary).log_likelihoods(
            self._probabilities
        )
        return pa.FixedSizeListArray.from_arrays(
            log_probs.ravel(), self._n_languages + 1
        )


def _uniform_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    return np.full(len(vocabulary.lengths), 1 / len(vocabulary.lengths))


def _words(texts: pa.Array) -> WordSpans:
    data, offsets = to_flat_bytes(texts)
    return split_words(fold_case(data), offsets, LETTERS)


def _count_words(texts: pa.Table) -> Counter[str]:
    counts: Counter[str] = Counter()
    for batch in split_batches_by_size(texts.to_batches()):
        words = _words(batch["text"])
        _, first_indices, batch_counts = np.unique(
            words.hashes(), return_index=True, return_counts=True
        )
        counts.update(
            dict(
                zip(
                    words.strings(first_indices).to_numpy(zero_copy_only=False),
                    batch_counts.tolist(),
                )
            )
        )
    return counts


def _fit_piece_probabilities(
    word_counts: Counter[str], vocabulary: Vocabulary, n_iterations: int
) -> np.ndarray:
    words = sorted(word_counts)
    lattice = Lattice(pa.array(words, pa.large_string()), vocabulary)
    weights = np.array([word_counts[word] for word in words], float)
    probabilities = uniform = _uniform_probabilities(vocabulary)
    for _ in range(n_iterations):
        counts = lattice.expected_counts(probabilities, weights)
        probabilities = (1 - SMOOTHING) * counts / max(
            1, counts.sum()
        ) + SMOOTHING * uniform
    return probabilities
