import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from ordermill.llm import queries
from ordermill.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)
from tests.support import settings


def expected_shard_positions(count: int, num_shards: int) -> Counter:
    return Counter(
        (position % num_shards, position // num_shards) for position in range(count)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 97, 1025, 10_001])
def test_permutation_is_bijective(spark, count):
    permuted = spark.range(count).select(permute(col("id"), count, 7)).collect()
    assert sorted(row[0] for row in permuted) == [*range(count)]


def test_permutation_is_uniform_and_uncorrelated_for_large_counts(spark):
    count = 10**15 + 1
    permuted = np.array(
        [
            row[0]
            for row in spark.range(4000).select(permute(col("id"), count, 1)).collect()
        ]
    )
    assert len(set(permuted)) == 4000 and 0 <= permuted.min() and permuted.max() < count
    assert abs(np.corrcoef(permuted[1:], permuted[:-1])[0, 1]) < 0.06
    assert np.histogram(permuted, 10, (0, count))[0].min() > 330


def test_query_assigns_each_document_exactly_once(spark, data_dir):
    sharded = queries.sharding(spark, data_dir)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(data_dir, "documents")
    }
    assert row_multiset(sharded, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert row_multiset(
        sharded, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "b"),
        (1, "b"),
        (2, very_long_text()),
    ]
    rows += [(n, "c") for n in range(60)]
    docs = with_clashing_columns(
        make_documents(spark, rows).withColumn("chars", length("text"))
    )
    columns = ("doc_id", "chars", "position", "shard", "slot")
    assignments = row_multiset(assign_shards(docs, 7), *columns)
    assert Counter(
        assignment[-2:] for assignment in assignments.elements()
    ) == expected_shard_positions(len(rows), 7)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            row_multiset(assign_shards(docs.repartition(5), 7), *columns) == assignments
        )
    assert row_multiset(assign_shards(docs, 7, seed=1), *columns) != assignments


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, [(n, "x") for n in range(300)]), 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(100)]


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(make_documents(spark, []), 4).count() == 0
