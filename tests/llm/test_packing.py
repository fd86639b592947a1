import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordermill.errors import InvalidInputError
from ordermill.llm import queries, tokenization
from ordermill.llm.packing import assemble_sequences, pack_pieces
from ordermill.llm.packing_plan import GroupingConfig, plan_packing, round_up_in_groups
from ordermill.llm.tokenization import TOKEN_ID_DTYPE, Encoder, tokenize_into_pieces
from ordermill.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    read_table_rows,
    with_clashing_columns,
)


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting that the (sequence, offset, length) placements are contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        *offsets, size = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and size <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_planned_sequences(
    lengths: list[int], capacity: int, grouping: GroupingConfig
) -> int:
    plan = sorted(plan_packing(Counter(lengths), capacity, grouping))
    assert [
        (p.first_piece + n, p.length) for p in plan for n in range(p.count)
    ] == list(enumerate(sorted(lengths)))
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.count)
    ]
    return count_sequences(placements, capacity)


@pytest.mark.parametrize("seed", range(25))
def test_plan_assigns_each_piece_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    lengths = [
        rng.randint(1, capacity) for _ in range(rng.randrange(60))
    ] * rng.randint(1, 20)
    num_sequences = count_planned_sequences(
        lengths,
        capacity,
        GroupingConfig(rng.choice([0.1, 0.25, 0.5]), rng.choice([8, 64])),
    )
    assert num_sequences <= 2 * sum(lengths) / capacity + 1


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert (
        count_planned_sequences(lengths, 100, GroupingConfig(large_share=0.99)) == 1100
    )
    assert count_planned_sequences(lengths, 100, GroupingConfig(large_share=0.2)) == 900


def test_groups_have_equal_cardinality_and_round_up():
    assert round_up_in_groups({9: 1, 8: 3, 6: 1, 5: 3}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 6: 1, 5: 1},
        5: {5: 2},
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    rng = random.Random(3)
    parts = [
        *"aZé'sΣİ1.商😀\x01\x1c\x85\xa0́ ",
        *" \t\n\x0b\x0c\r",
        " ",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)] + [
        "plain words " * 3
    ]
    tokenizer_json = Path(tokenizer_file(name)).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = Encoder(tokenizer_json, special_tokens_as_text=False)
    for batch in (texts, [text.replace("\x01", "b") for text in texts], [""]):
        ids, bounds = encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_word_cache_is_reused_across_tasks_on_same_worker(monkeypatch):
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    texts = pa.array(["Plain words, twice.", "<|endoftext|> words,"])
    first_ids, _ = Encoder(tokenizer_json, special_tokens_as_text=False)(texts)
    second_encoder = Encoder(tokenizer_json, special_tokens_as_text=False)
    monkeypatch.setattr(
        second_encoder, "_encode", lambda texts: pytest.fail(f"encoded again: {texts}")
    )
    assert second_encoder(texts)[0].tolist() == first_ids.tolist()
    assert len(Encoder(tokenizer_json, special_tokens_as_text=True)(texts)[0]) > len(
        first_ids
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 2000)
    rng = random.Random(5)
    tokenizer_json = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = Encoder(tokenizer_json, special_tokens_as_text=False)
    for _ in range(40):
        text = " ".join(f"w{rng.randrange(150)}" for _ in range(rng.randrange(90)))
        assert (
            encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_query_packs_all_tokens_near_optimally(spark, data_dir):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []
    for row in read_table_rows(data_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (row["doc_id"], n, n * 4096, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed = queries.sequence_packing(spark, data_dir)
    assert row_multiset(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    num_sequences = count_sequences(
        list(row_multiset(packed, "sequence_id", "offset", "length").elements()), 4096
    )
    assert num_sequences <= 1.002 * sum(piece[3] for piece in expected) / 4096 + 1


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a"),
        (2, None),
        (3, ""),
        (4, "a " * 999),
        (5, "a " * 1_100_000),
    ]
    pieces = tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, rows)),
        queries.training_encoding(),
        1000,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(with_clashing_columns(pieces), 1000)
    ).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, TOKEN_ID_DTYPE), sequence.offsets[1:]
        )
        actual.update(
            (doc_id, len(ids), ids[-1] == 1)
            for doc_id, ids in zip(sequence.doc_ids, parts)
        )
    eos_pieces = {
        (1, 3, True): 2,
        (None, 2, True): 1,
        (2, 1, True): 1,
        (3, 1, True): 1,
        (4, 1000, True): 1,
        (5, 1, True): 1,
    }
    assert actual == {**eos_pieces, (5, 1000, False): 1100}


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents(spark, []), queries.training_encoding(), 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(InvalidInputError, match="length"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
