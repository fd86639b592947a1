"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    Kernel,
    sizes_to_bounds,
    index_ranges,
    pack_segments,
    split_words,
    slice_text_batches,
    unpack_segments,
)
from ordermill.llm.columns import text_or_empty
from ordermill.validation import require

TOKEN_ID_DTYPE = "<u4"

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 64
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a Hugging Face `tokenizers` file and the end-of-document token id."""

    tokenizer_file: str
    end_id: int
    # Whether to encode special-token strings in the input as ordinary text rather than as special tokens.
    special_tokens_as_text: bool = False


def tokenize_into_pieces(
    docs_df: DataFrame, encoding: TokenizerConfig, max_length: int
) -> DataFrame:
    """Tokenize documents and return one row per chunk.

    The columns are `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids` (packed as
    `TOKEN_ID_DTYPE` bytes). Only documents longer than `max_length` tokens are split, into full chunks and a remainder.
    A null or empty text yields only the end-of-document id. Every row is treated as a document, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    require(max_length >= 1, "a sequence holds at least one token")
    definition = Path(encoding.tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, encoding.special_tokens_as_text)
        for batch in slice_text_batches(batches):
            ids, bounds = encoder(batch["text"])
            ids = np.insert(ids, bounds[1:], encoding.end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = index_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": chunk_lengths,
                    "ids": pack_segments(ids, sizes_to_bounds(chunk_lengths)),
                }
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _WordCache:
    """Size-bounded, Arrow-backed cache of token ids by word. When full, it evicts words that have not been reused."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._came_again = np.zeros(0, bool)

    def ids_of(self, distinct_words: pa.Array, encode: Kernel) -> pa.Array:
        """Return the token ids of each distinct word, encoding only the cache misses."""
        self._make_room()
        distinct_words = distinct_words.cast(pa.large_string())
        # This argument order builds the hash table from the few requested words rather than the whole cache.
        request_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        is_hit = request_idx >= 0
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[request_idx[is_hit]] = np.flatnonzero(is_hit)
        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids, self._came_again = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, encode(new_words).cast(pa.large_binary())]),
            np.concatenate([self._came_again | is_hit, np.zeros(len(new_words), bool)]),
        )
        # The memory pool would otherwise retain the old buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _make_room(self) -> None:
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            words = self._words.filter(self._came_again)
            ids = self._ids.filter(self._came_again)
            self._words, self._ids, self._came_again = (
                words,
                ids,
                np.zeros(len(words), bool),
            )


@lru_cache(maxsize=1)
def _get_word_cache(definition: str, special_tokens_as_text: bool) -> _WordCache:
    """Return the word cache for this tokenizer. It persists across tasks because Spark reuses Python workers."""
    return _WordCache()


class Encoder:
    """Encodes texts into a flat array of token ids and the offsets that delimit each text.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in any context. For
    such tokenizers, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool):
        # Spark has allocated the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        end_of_word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(end_of_word_suffix) and not self._encode([" \t\n"])[0]
        self._known = _get_word_cache(definition, special_tokens_as_text)
        self._divider_id = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return unpack_segments(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary()),
                TOKEN_ID_DTYPE,
            )
        words = split_words(texts)
        ids_per_word = self._known.ids_of(words.distinct, self._encode_words)
        ids, bounds = unpack_segments(ids_per_word.take(words.codes), TOKEN_ID_DTYPE)
        return ids, bounds[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        if not texts:
            return pa.array([], pa.binary())
        word_batches = [
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        ]
        ids, sizes = map(np.concatenate, zip(*map(self._encode_together, word_batches)))
        return pack_segments(ids, sizes_to_bounds(sizes))

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated token ids and the token count of each word.

        The words are encoded as one separator-delimited string, which halves the cost. They are encoded individually if
        the separator is not a single token or its id also appears elsewhere in the output.
        """
        if len(self._divider_id) == 1:
            (encoded,) = self._encode([f" {_SEPARATOR} ".join(["", *words, ""])])
            ids = np.frombuffer(encoded, TOKEN_ID_DTYPE)
            is_separator = ids == self._divider_id[0]
            (separator_idx,) = is_separator.nonzero()
            if len(separator_idx) == len(words) + 1:
                return ids[~is_separator], separator_idx[1:] - separator_idx[:-1] - 1
        ids, bounds = unpack_segments(
            pa.array(self._encode(words), pa.large_binary()), TOKEN_ID_DTYPE
        )
        return ids, np.diff(bounds)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]
