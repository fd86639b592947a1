"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands. Each set gets signatures for
its own band (`guest=False`) and the band below (`guest=True`). Within a band, similar sets differ in at most k shingles.
The shingle domain is split into more than k / 2 partitions of three parts each. By the pigeonhole principle, some
partition contains at most one difference, so two of its parts match. A signature hashes the set's shingles in two parts
of a partition. All such pairs are enumerated, so similar sets are guaranteed to share a signature.

The scheme uses more partitions than strictly required, so similar sets share several signatures. Each set can therefore
drop its most frequent signatures (empty or boilerplate ones) without missing any similar set.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.batches import sizes_to_bounds, index_ranges, split_words
from ordermill.validation import require

_PARTS_PER_PARTITION = 3
_MAX_DIFFS_PER_PARTITION = 1
_SUBSETS = list(
    combinations(
        range(_PARTS_PER_PARTITION), _PARTS_PER_PARTITION - _MAX_DIFFS_PER_PARTITION
    )
)
_SURPLUS_PERCENT = 30


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their word shingle sets is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        require(
            self.shingle_words >= 1 and 50 <= self.percent <= 100,
            "need at least one word and 50 to 100 percent",
        )


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set i is `shingles[bounds[i]:bounds[i + 1]]`: distinct 64-bit hashes in ascending order."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.shingles[a:b])
                for a, b in pairwise(self.bounds)
            ],
            pa.binary(),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects all output bits."""
    values = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each ASCII-lowercased text into a set of word shingles.

    A text with fewer than `shingle_words` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ).take(words.codes)
    padded = np.insert(hashes, np.repeat(words.bounds[1:], shingle_words - 1), 0)
    window_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        window_hashes *= np.uint64(0xD1342543DE82EF95)
        window_hashes += padded[offset : offset + len(window_hashes)]
    window_hashes = mix64(window_hashes)

    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sets = [
        _sorted_unique(window_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return ShingleSets(
        np.concatenate(sets), sizes_to_bounds([len(shingles) for shingles in sets])
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


class SignatureScheme:
    """PartEnum size bands and their partition counts for one similarity threshold."""

    def __init__(self, percent: int):
        self._percent = percent
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(percent, 95))
        # Band 0 holds only the empty set and has no partitions.
        self._tops = np.array(upper_bounds)
        max_diffs = self._tops * (100 - percent) // percent
        self._partitions = -(
            -(max_diffs + 1)
            * (100 + _SURPLUS_PERCENT)
            // (100 * (_MAX_DIFFS_PER_PARTITION + 1))
        )
        self._partitions[0] = 0

    def signature_count(self, sizes: np.ndarray) -> np.ndarray:
        return len(_SUBSETS) * (
            self._partitions[self._band(sizes, False)]
            + self._partitions[self._band(sizes, True)]
        )

    def spare(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        """Return how many signatures each set can safely drop in its own band, or in the band below if `guest`.

        This is one less than the number it is guaranteed to share with any similar set there. A pair is matched in the
        band of its smaller set. In the worst case, the differences are spread evenly across partitions.
        """
        band = self._band(sizes, guest)
        percent = self._percent
        max_diffs = np.minimum(sizes, self._tops[band]) * (100 - percent) // percent
        partitions = self._partitions[band]
        base_diffs, remainder = np.divmod(max_diffs, np.maximum(partitions, 1))
        shared_by_diffs = np.array(
            [
                comb(_PARTS_PER_PARTITION - diffs, len(_SUBSETS[0]))
                for diffs in range(_PARTS_PER_PARTITION + 1)
            ]
        )
        return (
            (partitions - remainder) * shared_by_diffs[base_diffs]
            + remainder * shared_by_diffs[base_diffs + 1]
            - 1
        )

    def signatures(
        self, sets: ShingleSets, guest: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit signatures and their set indices for each set's own band, or the band below if `guest`."""
        sizes = sets.sizes
        band = self._band(sizes, guest)
        partitions = self._partitions[band]
        # Hash each part as the sum of its shingles. A set with no partitions gets a dummy partition.
        part_counts = _PARTS_PER_PARTITION * np.maximum(partitions, 1)
        part_bounds = sizes_to_bounds(part_counts)
        part_index = (sets.shingles >> 33).view(np.int64) * np.repeat(
            part_counts, sizes
        ) >> 31
        part_sums = np.zeros(part_bounds[-1], np.uint64)
        np.add.at(
            part_sums, part_index + np.repeat(part_bounds[:-1], sizes), sets.shingles
        )

        set_index = np.repeat(np.arange(len(sizes)), partitions)
        partition = index_ranges(np.zeros_like(partitions), partitions)
        part_hashes = part_sums.reshape(-1, _PARTS_PER_PARTITION).take(
            part_bounds[set_index] // _PARTS_PER_PARTITION + partition, axis=0
        )
        partition_key = (band[set_index] << 40 | partition << 8).view(np.uint64)
        signatures = [
            mix64(
                sum(
                    (part_hashes[:, part] for part in subset),
                    mix64(partition_key + subset_index),
                )
            )
            for subset_index, subset in enumerate(_SUBSETS)
        ]
        return np.column_stack(signatures).ravel(), np.repeat(set_index, len(_SUBSETS))

    def _band(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        return np.maximum(np.searchsorted(self._tops, sizes) - guest, 0)
