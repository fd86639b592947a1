import random
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.columns import WHITESPACE
from ordermill.llm.line_dedup import MinRunLength, remove_duplicate_runs
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    read_table_rows,
    very_long_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "removed_lines")


def brute_force_line_dedup(
    rows: list[tuple[int, str | None]], min_run: MinRunLength
) -> Counter:
    """Compute the expected result by tracking every run of non-blank lines, of any length."""
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip(WHITESPACE))
            for line_no, line in enumerate(lines)
            if line.strip(WHITESPACE)
        ]
        removed = set()
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, content = zip(*non_blank_lines[start:end])
                if content in seen and (
                    len(content) >= min_run.lines
                    or sum(map(len, content)) >= min_run.chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(content)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id, deduplicated_text if removed else text, len(removed)] += 1
    return result


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert row_multiset(
        queries.line_dedup(spark, data_dir), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows, MinRunLength())


@pytest.mark.parametrize(
    "run", [MinRunLength(1, 99), MinRunLength(3, 12), MinRunLength(5, 99)], ids=str
)
def test_matches_brute_force_with_few_distinct_lines(spark, run):
    rng = random.Random(run.lines)
    lines = [
        "a",
        "bb",
        " bb\r",
        "cccc",
        "dddddddd",
        "e" * 12,
        "",
        "  ",
        *"fghij"[: 10 - 2 * run.lines],
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(80)
    ]
    assert row_multiset(
        remove_duplicate_runs(make_documents(spark, rows), run), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows, run)


def test_handles_edge_case_rows(spark):
    long_text = very_long_text()
    rows = [
        (None, "a\nb\nc"),
        *[(1, "x\na\n\nb\nc\ny")] * 2,
        (2, None),
        (3, ""),
        (4, "a\nb"),
    ]
    rows += [(5, long_text), (6, f"new\n{long_text}"), (7, "z\n" * 9)]
    cleaned = remove_duplicate_runs(with_clashing_columns(make_documents(spark, rows)))
    expected = [
        (None, "a\nb\nc", 0),
        *[(1, "x\ny", 4)] * 2,
        (2, None, 0),
        (3, "", 0),
        (4, "a\nb", 0),
        (5, long_text, 0),
    ]
    assert row_multiset(cleaned.filter("doc = 'theirs'"), *RESULT_COLUMNS) == Counter(
        [*expected, (6, "new", 32_000), (7, "z\n", 8)]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_runs(make_documents(spark, [])).collect() == []
