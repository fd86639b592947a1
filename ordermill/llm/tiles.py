"""Verify candidate pairs within each cell, in tiles. A tile compares two bounded blocks, or one block with itself."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.salting import salted_aggregate, with_salt

BLOCK_DOCUMENTS = 256
_BLOCK_SHINGLES = 1 << 20
_COLUMN_CHUNK_SIZE = 2048


def plan_tiles(
    assignments_df: DataFrame, docs_per_block: int, *passthrough_cols: str
) -> DataFrame:
    """Aggregate (`doc_id`, `cell`) rows into one row per document with its cell assignments (`seats`).

    Single-member cells are dropped. Each assignment records whether the cell `is_small` (has at most `docs_per_block`
    members) and how many `blocks` it is split into. Large cells sort first.
    """
    salted_df = with_salt(assignments_df, "doc_id")
    cell_stats_df = salted_aggregate(
        salted_df, "cell", members=(F.sum, lit(1)), volume=(F.sum, col("n_shingles"))
    )
    num_members = col("members")
    num_blocks = least(
        ceil(greatest(num_members / docs_per_block, col("volume") / _BLOCK_SHINGLES)),
        num_members,
    )
    assignment = struct(
        (num_members <= docs_per_block).alias("is_small"),
        "cell",
        num_blocks.alias("blocks"),
    )
    candidates_df = salted_df.join(
        cell_stats_df.filter(num_members > 1), ["cell", "salt"]
    )
    return candidates_df.groupBy("doc_id", *passthrough_cols).agg(
        sort_array(collect_list(assignment)).alias("seats")
    )


def verify_tiles(
    members_df: DataFrame,
    threshold_percent: int,
    assignment_filter: Column | None = None,
) -> DataFrame:
    """Return one row per tile and matched document with its match count (`links`) and `anchor` in that tile.

    The anchor is the smallest id in the document's connected component within the tile. Input rows have `doc_id`,
    `shingles`, `n_shingles`, `copies` and `seats`. A pair that shares several cells is counted only in the first, so
    each link is found once. Pairs are never materialised as rows.
    """

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, first_block, second_block = key
        return _find_tile_links(tile, first_block != second_block, threshold_percent)

    own_block = pmod(xxhash64("doc_id", "seat.cell"), col("seat.blocks"))
    partner_block = col("partner_block")
    return (
        members_df.select("*", posexplode("seats").alias("seat_no", "seat"))
        .filter(lit(True) if assignment_filter is None else assignment_filter)
        .withColumn("partner_block", explode(sequence(lit(0), col("seat.blocks") - 1)))
        .select(
            "seat.cell",
            least(own_block, partner_block).alias("first_block"),
            greatest(own_block, partner_block).alias("second_block"),
            (own_block > partner_block).alias("second"),
            F.slice("seats.cell", 1, col("seat_no")).alias("earlier_cells"),
            "doc_id",
            "shingles",
            "n_shingles",
            "copies",
        )
        .groupBy("cell", "first_block", "second_block")
        .applyInArrow(verify_tile, "doc_id long, anchor long, links long")
    )


def _find_tile_links(
    tile: pa.Table, is_cross_block: bool, threshold_percent: int
) -> pa.Table:
    batch = tile.sort_by("doc_id").combine_chunks().to_batches()[0]
    doc_ids, sizes, copies = (
        batch[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    in_second_block = batch["second"].to_numpy(zero_copy_only=False)
    left = np.flatnonzero(~in_second_block)
    right = np.flatnonzero(in_second_block) if is_cross_block else left

    overlap = _intersection_sizes(batch["shingles"], left, right)
    is_linked = 100 * overlap >= threshold_percent * (
        sizes[left, None] + sizes[right] - overlap
    )
    is_linked &= (left[:, None] != right) & (
        _intersection_sizes(batch["earlier_cells"], left, right) == 0
    )

    link_counts = np.zeros(len(doc_ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    left_idx, right_idx = np.nonzero(is_linked)
    anchors = doc_ids[_label_components(len(doc_ids), left[left_idx], right[right_idx])]
    return pa.table(
        {
            "doc_id": doc_ids[link_counts > 0],
            "anchor": anchors[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left and right set as a product of binary incidence matrices.

    Values that occur in only one set are skipped, so the result is not meaningful for a set paired with itself.
    """
    values = sets.flatten().to_numpy()
    row_idx = sets.value_parent_indices().to_numpy()
    overlap = np.zeros((len(left), len(right)), np.int64)
    if not len(values) or not overlap.size:
        return overlap
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    row_idx = row_idx[order][equals_prev | equals_next]
    col_idx = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    column_count = int(col_idx.max(initial=-1)) + 1
    for start in range(0, column_count, _COLUMN_CHUNK_SIZE):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _COLUMN_CHUNK_SIZE]))
        incidence = np.zeros(
            (
                max(left[-1], right[-1]) + 1,
                min(column_count - start, _COLUMN_CHUNK_SIZE),
            ),
            np.float32,
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of the nodes 0 .. num_nodes - 1 with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
