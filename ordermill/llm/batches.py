"""Vectorised text processing inside a task, using Arrow and NumPy on size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Kernels use roughly a dozen bytes of memory per byte of text. This is a soft limit: a single text is never split.
SLICE_BYTES = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) indices of consecutive chunks, each smaller than `limit` excluding its last item."""
    chunk_ids = sizes_to_bounds(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of their `text` column, which must not contain nulls."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[start:end]


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel], result_type: str, text: Column
) -> Column:
    """Apply a kernel to a non-null text column as an Arrow UDF. The kernel is created once per task."""

    @arrow_udf(result_type)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in slice_text_batches(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield kernel(batch["text"])

    # The UDF is deterministic; the flag only stops Spark from duplicating the expensive call into pushed-down filters.
    return run.asNondeterministic()(text)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise each segment of an array as one binary value."""
    offsets = pa.array(bounds * values.strides[0], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack_segments(
    binaries: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise non-null binaries or strings into a flat array of values and the bounds of each segment."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // np.dtype(dtype).itemsize


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values.take(self.codes, axis=0), self.bounds)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    encoded = parts.values.filter(is_word).dictionary_encode()
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )
