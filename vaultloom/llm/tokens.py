"""Encode text as token ids using a public tokenizer file."""

import os
import string
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vaultloom.llm.words import (
    WordCache,
    byte_membership_mask,
    to_flat_bytes,
    split_words_by_mask,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Number of words whose token ids are cached per Python worker (about 100 MB).
WORD_CACHE_SIZE = 1_500_000
ENCODE_BATCH_SIZE = 2048
# Punctuation that is tokenized separately from the preceding letter.
TRAILING_PUNCTUATION = b".,;:!?$%&*#"
_PROBE_TEXT = "It's  a test,\n\tof 12 Words... and (other) marks?! "


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Encodes texts without adding special tokens.

    With `wordwise`, each distinct word is encoded once and cached, which is many times faster. This requires a
    tokenizer that discards whitespace and splits letters from punctuation.
    """

    def __init__(self, definition: str, wordwise: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_each, WORD_CACHE_SIZE) if wordwise else None
        probe = pa.array([_PROBE_TEXT])
        if self.encode(probe)[0].tolist() != self._encode_each(probe)[0].as_py():
            raise ValueError("this tokenizer does not encode word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. Null text is treated as empty."""
        if self._memo is None:
            token_ids = self._encode_each(texts.fill_null(""))
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        data, offsets = to_flat_bytes(texts)
        split_mask = byte_membership_mask(
            data[:-1], string.ascii_letters.encode()
        ) & byte_membership_mask(data[1:], TRAILING_PUNCTUATION)
        words = split_words_by_mask(
            data,
            offsets,
            ~byte_membership_mask(data, string.whitespace.encode()),
            split_mask,
        )
        token_ids = self._memo(words)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[words.text_offsets],
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        token_ids = [
            encoding.ids
            for batch in batched(
                texts.to_numpy(zero_copy_only=False), ENCODE_BATCH_SIZE
            )
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return pa.array(token_ids, pa.large_list(pa.uint32()))


@lru_cache(maxsize=1)
def worker_encoder(definition: str, wordwise: bool) -> Encoder:
    """Return the Python worker's encoder, cached across tasks. Single-threaded by default to use one core per task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, wordwise)
