import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import qgram_search, queries
from ordermill.llm.decontamination import drop_leaks, flag_contamination
from ordermill.llm.qgram_search import MatchConfig, PassageIndex
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    random_text,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)


def folded(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def min_substring_edit_distance(passage: str, text: str) -> int:
    chars = np.array([*text], "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Corrupt the text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(30, 7, 9, 6, 4)], ids=["usual", "lenient"]
)
@pytest.mark.parametrize("hits_at_once", [50, 200_000])
def test_qgram_search_matches_full_alignment(matching, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [random_text(rng, num_words) for num_words in (1, 3, 5, 9, 14, 25)] + [
        "ab " * 40,
        "",
    ]
    quotes = [
        apply_random_edits(rng, item[rng.randrange(4) :], rng.randrange(9))
        for item in items[1:-1] * 10
    ]
    texts = [
        f"{random_text(rng, rng.randrange(4))} {quote} {random_text(rng, rng.randrange(4))}"
        for quote in quotes
    ]
    texts += ["", "?"]

    passages = [
        item[start:end]
        for item in map(folded, items)
        for start, end in matching.passages(len(item))
    ]
    expected = {
        (text_index, passage_index): edits
        for text_index, text in enumerate(map(folded, texts))
        for passage_index, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= matching.edit_budget(len(passage))
    }
    matches = np.sort(PassageIndex(items, matching).search(texts), order="edits")[::-1]
    assert {
        (match["text"], match["passage"]): match["edits"] for match in matches
    } == expected
    assert len(set(expected.values())) > 4


def test_query_finds_quoted_items_without_false_positives(spark, data_dir):
    items = {
        row["item_id"]: folded(row["text"])
        for row in read_table_rows(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: folded(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    result = queries.decontamination(spark, data_dir).collect()
    flagged = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert exact_matches and exact_matches <= flagged
    for doc_id, item_id in flagged - exact_matches:
        passages = [
            items[item_id][start:end]
            for start, end in MatchConfig().passages(len(items[item_id]))
        ]
        assert (
            min(
                min_substring_edit_distance(passage, texts[doc_id])
                for passage in passages
            )
            <= 5
        )
    assert len(result) == len(texts) and all(
        row.contaminated == bool(row.leaks) for row in result
    )


@pytest.mark.parametrize("block_chars", [200, 10_000])
def test_handles_edge_case_rows(spark, block_chars):
    rng = random.Random(2)
    first_item = random_text(rng, 30)
    second_item = random_text(rng, 30)
    long_text = very_long_text()
    benchmark = make_documents(
        spark,
        [(1, first_item), (1, first_item), (None, second_item), (2, None), (3, "yes")],
        "item_id",
    )
    reformatted = first_item.upper().replace(" ", ",\n ")
    rows = [
        *[(1, f"😀 {reformatted}!")] * 2,
        (None, second_item),
        (2, None),
        (3, ""),
        (4, "yes"),
        (5, f"{long_text} {first_item}"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (6, first_item[:60]), (7, first_item[60:120])])
    )
    leaks = flag_contamination(docs, benchmark, block_chars=block_chars).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert row_multiset(leaks, "*") == {
        (1, 1, 2, 2 + len(reformatted), 0, 1.0): 2,
        (None, None, 0, len(second_item), 0, 1.0): 1,
        (5, 1, len(long_text) + 1, len(long_text) + 1 + len(first_item), 0, 1.0): 1,
    }
    assert row_multiset(drop_leaks(docs, benchmark), "doc_id", "leaks") == Counter(
        (n, "theirs") for n in (2, 3, 4, 6, 7)
    )


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        drop_leaks(
            make_documents(spark, [(1, "text")]), make_documents(spark, [], "item_id")
        ).count()
        == 1
    )
    assert (
        drop_leaks(
            make_documents(spark, [(1, "text")]),
            make_documents(spark, [(1, None)], "item_id"),
        ).count()
        == 1
    )
    assert (
        drop_leaks(
            make_documents(spark, []),
            make_documents(spark, [(1, "text " * 20)], "item_id"),
        ).count()
        == 0
    )
