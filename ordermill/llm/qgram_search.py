"""Approximate passage matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

One edit affects at most q of a passage's q-grams, so a passage of n characters that occurs with k edits shares at
least n + 1 - q(k + 1) q-grams with the text, all on k + 1 adjacent diagonals. Counting shared q-grams in overlapping
bands of diagonals therefore has no false negatives, and only the bands that reach this threshold are aligned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ordermill.llm.batches import (
    sizes_to_bounds,
    to_code_points,
    index_ranges,
    chunk_by_size,
)
from ordermill.validation import require

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Repetitive text can share a huge number of q-grams with a repetitive item, so hits are processed in batches.
_HITS_AT_ONCE = 200_000
_ALIGNMENT_BATCH_SIZE = 20_000

MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "item", "passage", "start", "end", "edits")]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings that define when an item matches a text.

    Matching is case-insensitive, and each run of non-alphanumeric characters collapses to one space. An item is split
    into passages of `passage_chars` (about 13 words), one every `stride` characters plus one at its end. A shorter item
    is a single passage. Items under `min_chars` are skipped because they are too short for a meaningful match.
    """

    passage_chars: int = 80
    stride: int = 8
    min_chars: int = 24
    chars_per_edit: int = 16
    q: int = 11

    def __post_init__(self):
        require(
            1 <= self.q <= self.min_chars <= self.passage_chars,
            "need 1 <= q <= min_chars <= passage_chars",
        )
        require(
            self.stride >= 1 and self.chars_per_edit >= 1,
            "stride and chars_per_edit must be positive",
        )

    def edit_budget(self, size: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a passage, capped so that at least one q-gram stays intact."""
        return np.minimum(size // self.chars_per_edit, size // self.q - 1)

    def passages(self, item_size: int) -> list[tuple[int, int]]:
        size = min(item_size, self.passage_chars)
        starts = [*range(0, item_size - size, self.stride), item_size - size]
        return [(start, start + size) for start in starts if size >= self.min_chars]


class NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, with each text's range and each character's offset in the original input."""

    chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origin: np.ndarray
    original_starts: np.ndarray


def normalise_texts(texts: Sequence[str]) -> NormalisedTexts:
    code_points = to_code_points(" ".join([*texts, ""]))
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else _SPACE
        )
    chars = char_map.take(code_points)
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    original_offsets = np.flatnonzero(keep_mask)
    original_bounds = sizes_to_bounds([len(text) + 1 for text in texts])
    bounds = np.searchsorted(original_offsets, original_bounds)
    return NormalisedTexts(
        chars.take(original_offsets),
        bounds[:-1],
        np.maximum(bounds[1:] - 1, bounds[:-1]),
        original_offsets,
        original_bounds,
    )


class PassageIndex:
    """A q-gram index over the passages of a block of items."""

    def __init__(self, items: Sequence[str], config: MatchConfig):
        normalised = normalise_texts(items)
        self._q, self._chars = config.q, normalised.chars
        passages = [
            (item, item_start + start, item_start + end)
            for item, (item_start, item_end) in enumerate(
                zip(normalised.starts.tolist(), normalised.ends.tolist())
            )
            for start, end in config.passages(item_end - item_start)
        ]
        self._item, self._start, self._end = (
            np.array(passages, np.int64).reshape(-1, 3).T.copy()
        )
        self.passages_per_item = np.bincount(self._item, minlength=len(items))
        self._budget = config.edit_budget(self._end - self._start)
        self._needed = self._end - self._start + 1 - config.q * (self._budget + 1)
        # Diagonals are binned into lanes. A band spans two adjacent lanes, so every match falls within some band.
        self._lane = int(config.edit_budget(config.passage_chars)) + 1

        indexed_items = np.flatnonzero(self.passages_per_item)
        gram_counts = (
            (normalised.ends - normalised.starts)[indexed_items] - config.q + 1
        )
        positions = index_ranges(normalised.starts[indexed_items], gram_counts)
        hashes = self._hash_grams(normalised.chars)[positions]
        order = np.argsort(hashes)
        self._gram_hash = hashes[order]
        self._gram_place = positions[order]
        self._gram_first_passage = np.repeat(
            np.searchsorted(self._item, indexed_items), gram_counts
        )[order]
        self._sieve_shift = max(27 - len(hashes).bit_length(), 6)
        self._sieve = np.zeros(1 << (32 - self._sieve_shift), bool)
        self._sieve[hashes >> self._sieve_shift] = True

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return a `MATCH_DTYPE` record per region that matches a passage; `start` and `end` are code point offsets."""
        normalised = normalise_texts(texts)
        matches = [np.empty(0, MATCH_DTYPE)]
        for text_pos, gram_index in self._shared_grams(normalised.chars):
            regions = self._dense_regions(normalised, text_pos, gram_index)
            for batch_start in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(
                        normalised,
                        *regions[:, batch_start : batch_start + _ALIGNMENT_BATCH_SIZE],
                    )
                )
        return np.concatenate(matches)

    def _hash_grams(self, chars: np.ndarray) -> np.ndarray:
        """Hash every q-gram. Collisions only inflate hit counts, so they cannot cause false negatives."""
        hashes = np.zeros(max(len(chars) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def _shared_grams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text position, q-gram index) hits in batches that overlap by the length of a full match."""
        hashes = self._hash_grams(chars)
        text_pos = np.flatnonzero(self._sieve.take(hashes >> self._sieve_shift))
        first_gram = np.searchsorted(self._gram_hash, hashes[text_pos])
        hit_counts = (
            np.searchsorted(self._gram_hash, hashes[text_pos], "right") - first_gram
        )
        overlap = int(np.max(self._end - self._start, initial=0)) + self._lane
        for start, end in chunk_by_size(hit_counts, _HITS_AT_ONCE):
            batch = slice(start, end + overlap)
            yield np.repeat(text_pos[batch], hit_counts[batch]), index_ranges(
                first_gram[batch], hit_counts[batch]
            )

    def _dense_regions(
        self, normalised: NormalisedTexts, text_pos: np.ndarray, gram_index: np.ndarray
    ) -> np.ndarray:
        """Return the text, passage and lowest diagonal of every band in which a passage meets its q-gram threshold."""
        num_lanes = (len(normalised.chars) + len(self._chars)) // self._lane + 2
        lane = (
            text_pos - self._gram_place[gram_index] + len(self._chars)
        ) // self._lane
        band = self._gram_first_passage[gram_index] * num_lanes + lane
        bands, band_of_hit, hit_counts = np.unique(
            np.concatenate([band, band + 1]), return_inverse=True, return_counts=True
        )
        # Prune early: a band below the threshold for the whole item is also below it for each of the item's passages.
        candidates = np.flatnonzero(
            (hit_counts >= self._needed[bands // num_lanes])[band_of_hit]
        )
        text_pos = np.tile(text_pos, 2)[candidates]
        item_pos = self._gram_place[np.tile(gram_index, 2)[candidates]]

        first_passage = np.searchsorted(self._end, item_pos + self._q)
        passage_counts = np.searchsorted(self._start, item_pos, "right") - first_passage
        text = np.searchsorted(normalised.starts, text_pos, "right") - 1
        hit_coords = (
            np.repeat(text, passage_counts),
            index_ranges(first_passage, passage_counts),
            np.repeat(band_of_hit[candidates], passage_counts),
        )
        shape = (len(normalised.starts), len(self._start), len(bands) + 1)
        regions, shared_counts = np.unique(
            np.ravel_multi_index(hit_coords, shape), return_counts=True
        )
        text, passage, band = np.unravel_index(regions, shape)
        diagonal = (bands[band] % num_lanes - 1) * self._lane - len(self._chars)
        return np.stack([text, passage, diagonal])[
            :, shared_counts >= self._needed[passage]
        ]

    def _align(
        self,
        normalised: NormalisedTexts,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Align each passage within its band plus one lane on either side, and return the matches within the edit budget."""
        width = 4 * self._lane
        start = self._start[passage]
        size = self._end[passage] - self._start[passage]
        window_start = start + diagonal - self._lane
        positions = window_start + np.arange(size.max() + width)[:, None]
        in_bounds = (positions >= normalised.starts[text]) & (
            positions < normalised.ends[text]
        )
        window = np.where(in_bounds, normalised.chars.take(positions, mode="clip"), 0)

        # Each dynamic programming cell encodes edits * width + the starting diagonal of its alignment.
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        cells = np.repeat(diagonals, len(text), axis=1)
        for row in range(size.max()):
            next_cells = cells + edit_cost * (
                window[row : row + width] != self._chars.take(start + row, mode="clip")
            )
            next_cells[:-1] = np.minimum(next_cells[:-1], cells[1:] + edit_cost)
            next_cells = (
                np.minimum.accumulate(next_cells - edit_cost * diagonals)
                + edit_cost * diagonals
            )
            cells = np.where(row < size, next_cells, cells)

        edits, start_diagonal = np.divmod(cells.min(axis=0), width)
        endpoints = np.clip(
            [
                window_start + start_diagonal,
                window_start + size + cells.argmin(axis=0) - 1,
            ],
            normalised.starts[text],
            None,
        )
        first, last = (
            normalised.origin[np.minimum(endpoints, normalised.ends[text] - 1)]
            - normalised.original_starts[text]
        )
        matches = np.rec.fromarrays(
            [text, self._item[passage], passage, first, last + 1, edits], MATCH_DTYPE
        )
        return matches[edits <= self._budget[passage]]
