"""Count greedy longest-match WordPiece tokens in linear time without materialising the tokens.

The vocabulary is stored as a trie. When a node has no transition for the next byte, it gives the number of tokens that
greedy matching would have emitted by then (its failure pops) and the node for the unmatched suffix (its failure link),
so no byte is matched twice. See Song et al., "Fast WordPiece Tokenization" (2021).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.batches import apply_text_kernel, split_words, unpack_segments
from ordermill.llm.columns import text_or_empty, unwrap_row, wrap_row
from ordermill.llm.vocabularies import WordPieces

_WORD_START, _PIECE_START, _DEAD_END = 0, 1, 2

# With this many words or fewer remaining, a plain loop is faster than vectorised operations.
_SMALL_BATCH_WORDS = 24


@dataclass(frozen=True)
class Automaton:
    """Trie arrays indexed by node. Nodes are numbered breadth-first, so each node's children are contiguous."""

    parent: np.ndarray
    byte: np.ndarray
    link: np.ndarray
    pops: np.ndarray
    # Number of tokens still to count if the word ends at this node; -1 if the remaining suffix cannot be tokenized.
    closing_pops: np.ndarray


def build_automaton(vocabulary: WordPieces) -> Automaton:
    pieces = {
        (root, piece)
        for root, root_pieces in (
            (_WORD_START, vocabulary.opening),
            (_PIECE_START, vocabulary.continuing),
        )
        for piece in root_pieces
        if piece.split() == [piece]
    }
    prefixes = sorted(
        {
            (length, root, piece[:length])
            for root, piece in pieces
            for length in range(1, len(piece) + 1)
        }
    )
    node_ids = {(_WORD_START, b""): _WORD_START, (_PIECE_START, b""): _PIECE_START}
    node_ids.update(
        {
            (root, prefix): node
            for node, (_, root, prefix) in enumerate(prefixes, _DEAD_END + 1)
        }
    )
    transitions = {
        (node_ids[root, prefix[:-1]], prefix[-1]): node_ids[root, prefix]
        for _, root, prefix in prefixes
    }

    failure_links = [_DEAD_END] * 3
    failure_pops = [0] * 3
    closing_pops = [-1, 0, -1]
    for (_, root, prefix), (parent, byte) in zip(prefixes, transitions):
        if (root, prefix) in pieces:
            target, pop_count = _PIECE_START, 1
        else:
            fallback = failure_links[parent]
            pop_count = failure_pops[parent]
            while fallback != _DEAD_END and (fallback, byte) not in transitions:
                fallback, pop_count = (
                    failure_links[fallback],
                    pop_count + failure_pops[fallback],
                )
            target = transitions.get((fallback, byte), _DEAD_END)
        failure_links.append(target)
        failure_pops.append(pop_count)
        closing_pops.append(
            -1 if closing_pops[target] < 0 else pop_count + closing_pops[target]
        )

    edges = np.array([(-1, 0)] * 3 + list(transitions), np.int32)
    return Automaton(
        edges[:, 0],
        edges[:, 1],
        *np.array([failure_links, failure_pops, closing_pops], np.int32),
    )


class PieceCounter:
    """Vectorised token counter that runs the automaton over all distinct words in a batch of texts."""

    def __init__(self, automaton: Automaton):
        self._automaton = automaton
        nodes = np.arange(len(automaton.parent))
        children = nodes[_DEAD_END + 1 :]
        parents = automaton.parent[children]
        # The child of a node for a byte is `_before_children[node] + _child_rank[node, byte]`; rank 0 means no child.
        self._before_children = np.searchsorted(automaton.parent, nodes) - 1
        self._child_rank = np.zeros((len(nodes), 256), np.uint8)
        self._child_rank[parents, automaton.byte[children]] = (
            children - self._before_children[parents]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        token_counts = self._count(*unpack_segments(words.distinct, "u1"))
        counts = [
            np.diff(words.bounds),
            words.total(np.maximum(token_counts, 1)),
            words.total((token_counts < 0).astype(np.int64)),
        ]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])

    def _count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each word, or -1 if the word cannot be tokenized."""
        failure_links = self._automaton.link
        failure_pops = self._automaton.pops
        word_idx, pos, end = np.arange(len(bounds) - 1), bounds[:-1], bounds[1:]
        node, pop_count = np.full(len(word_idx), _WORD_START), np.zeros(
            len(word_idx), np.int64
        )
        last_node = node.copy()
        total_pops = pop_count.copy()
        while len(word_idx) > _SMALL_BATCH_WORDS:
            rank = self._child_rank[node, data[pos]]
            has_child = rank > 0
            pop_count = np.where(has_child, pop_count, pop_count + failure_pops[node])
            node = np.where(
                has_child, self._before_children[node] + rank, failure_links[node]
            )
            pos = pos + has_child
            last_node[word_idx], total_pops[word_idx] = node, pop_count
            active = np.flatnonzero((pos < end) & (node != _DEAD_END))
            word_idx, pos, end, node, pop_count = (
                values[active] for values in (word_idx, pos, end, node, pop_count)
            )
        for i, start, stop in zip(word_idx, pos, end):
            last_node[i], suffix_pops = self._walk(
                last_node[i], data[start:stop].tobytes()
            )
            total_pops[i] += suffix_pops
        closing_pops = self._automaton.closing_pops[last_node]
        return np.where(closing_pops < 0, -1, total_pops + closing_pops)

    def _walk(self, node: int, suffix: bytes) -> tuple[int, int]:
        """Consume one word's suffix starting at `node`, and return the final node and the number of tokens popped."""
        pop_count = 0
        for byte in suffix:
            while not (rank := self._child_rank.item(node, byte)):
                if node == _DEAD_END:
                    return node, pop_count
                node, pop_count = self._automaton.link.item(
                    node
                ), pop_count + self._automaton.pops.item(node)
            node = self._before_children.item(node) + rank
        return node, pop_count


def count_tokens(docs_df: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns in a single pass without a shuffle.

    Words are delimited by ASCII whitespace and may be any length. A word that greedy matching cannot tokenize counts as
    one unknown token. Null and empty texts count as 0. Rows are processed independently, so duplicate rows, null ids
    and empty inputs pass through. Existing columns with the three output names are replaced.
    """
    automaton = build_automaton(vocabulary)
    counts = apply_text_kernel(
        lambda: PieceCounter(automaton),
        "n_words long, n_tokens long, n_unknown long",
        text_or_empty(),
    )
    counts_df = docs_df.select(wrap_row(), counts.alias("counts")).select(
        "row", "counts.*"
    )
    return unwrap_row(counts_df, "n_words", "n_tokens", "n_unknown")
