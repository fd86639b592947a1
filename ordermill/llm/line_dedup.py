"""Remove duplicate runs of lines across the corpus, using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest span starting at a given line that meets the minimum run length. Its fingerprint is its
smallest line hash. Windows depend only on content, so two equal runs are guaranteed to share a fingerprint.

Positions are joined on fingerprint, and only those whose fingerprint occurs more than once are extended left and
right. Equal extensions are then grouped rather than compared pairwise, so a line shared by a million documents takes
linear work and no matches are lost. Overlapping extensions combine to cover runs of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermill.functions.arrays import bind
from ordermill.llm.columns import WHITESPACE, text_or_empty, unwrap_row, wrap_row
from ordermill.llm.salting import salted_aggregate, with_salt
from ordermill.sources.scratch import materialise
from ordermill.validation import require


@dataclass(frozen=True)
class MinRunLength:
    """Thresholds for consecutive lines to count as a run: at least `lines` lines or at least `chars` characters."""

    lines: int = 3
    chars: int = 200

    def __post_init__(self):
        require(
            self.lines >= 1 and self.chars >= 1,
            "a run has at least one line and one character",
        )

    def reached_by(self, lines: Column) -> Column:
        chars = aggregate(lines["chars"], lit(0), lambda acc, x: acc + x)
        return (F.size(lines) >= self.lines) | (chars >= self.chars)


def remove_duplicate_runs(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from `text`, and add a `removed_lines` count.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same document. Lines are trimmed
    before comparison. Blank lines are ignored when matching, but are removed along with a run that encloses them. A
    document whose lines are all removed is kept with empty text.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort first. Rows with the same id and
    text are treated as one document and get the same result; different texts with the same id are ordered by hash.
    Other columns pass through, but an existing `removed_lines` is overwritten. Empty input yields empty output.
    """
    doc_key = struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias("doc")
    doc_lines = materialise(
        docs.select(doc_key, _line_metadata(text_or_empty()).alias("lines"))
    )
    extensions = materialise(
        _extend_anchors(
            _find_shared_fingerprints(doc_lines, min_run), doc_lines, min_run
        )
    )
    # This table grows with the corpus, so it must not be broadcast. A shuffle hash join avoids sorting the texts.
    duplicate_lines = materialise(_find_duplicate_lines(extensions)).hint(
        "shuffle_hash"
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), "repeated_lines"
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = col("row.text").cast("string")
    is_unchanged = isnull("repeated_lines")
    cleaned = (
        docs.select(wrap_row(), doc_key)
        .join(duplicate_lines, "doc", "left")
        .withColumns(
            {
                "text": when(is_unchanged, text).otherwise(
                    bind(split(text, "\n"), join_remaining_lines)
                ),
                "removed_lines": when(is_unchanged, 0).otherwise(
                    F.size("repeated_lines")
                ),
            }
        )
    )
    return unwrap_row(cleaned, "text", "removed_lines")


def _line_metadata(text: Column) -> Column:
    """Return the `number`, `hash` and `chars` of each non-blank line."""

    def build_line_struct(line: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            unhex(md5(line)).alias("hash"),
            length(line).alias("chars"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    return F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )


def _window_minima(lines: Column, min_run: MinRunLength) -> Column:
    """Return the 1-based positions of the lines that have the smallest hash in at least one window."""

    def find_min_position(start: Column) -> Column:
        sizes = sequence(lit(1), lit(min_run.lines))
        window_size = array_min(
            F.filter(
                sizes, lambda size: min_run.reached_by(F.slice(lines, start, size))
            )
        )
        hashes = F.slice(lines, start, window_size)["hash"]
        return (
            start
            - 1
            + bind(
                hashes,
                lambda window: array_position(window, array_min(window)).cast("int"),
            )
        )

    return array_distinct(
        array_compact(transform(lines, lambda _, index: find_min_position(index + 1)))
    )


def _find_shared_fingerprints(doc_lines: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Return, per document, the positions (`anchors`) whose fingerprint occurs more than once in the corpus."""

    def with_fingerprint(position: Column) -> Column:
        return struct(
            position.alias("at"),
            xxhash64(element_at("lines", position)["hash"]).alias("fingerprint"),
        )

    # Look up fingerprints before exploding, to avoid copying all of a document's lines into every output row.
    fingerprints = transform(_window_minima(col("lines"), min_run), with_fingerprint)
    positions = with_salt(doc_lines.select("doc", inline(fingerprints)), "doc")
    counts = salted_aggregate(positions, "fingerprint", places=(F.sum, lit(1)))
    shared = positions.join(
        counts.filter(col("places") > 1), ["fingerprint", "salt"], "left_semi"
    )
    return shared.groupBy("doc").agg(collect_set("at").alias("anchors"))


def _extend_anchors(
    anchors: DataFrame, doc_lines: DataFrame, min_run: MinRunLength
) -> DataFrame:
    """Extend each anchor into every run of up to a window's length, returning its `content`, `place` and `last` line.

    Two-line spans are always considered, so that adjacent extensions overlap.
    """

    def enumerate_spans(anchor: Column) -> Column:
        relative_spans = [
            (offset, size)
            for size in range(1, max(min_run.lines, 2) + 1)
            for offset in range(size)
        ]
        return array(
            *[
                struct((anchor - offset).alias("start"), lit(size).alias("size"))
                for offset, size in relative_spans
            ]
        )

    lines, segment = col("lines"), col("stretch")
    valid_spans = F.filter(
        flatten(transform("anchors", enumerate_spans)),
        lambda span: (span["start"] >= 1)
        & (span["start"] + span["size"] - 1 <= F.size(lines)),
    )
    segments = transform(
        _distinct_structs(valid_spans),
        lambda span: F.slice(lines, span["start"], span["size"]),
    )
    runs = doc_lines.join(anchors, "doc").select(
        "doc", explode(segments).alias("stretch")
    )
    hashes = aggregate(segment["hash"], lit(b""), lambda acc, x: concat(acc, x))
    return runs.filter(min_run.reached_by(segment)).select(
        unhex(md5(hashes)).alias("content"),
        struct("doc", segment[0]["number"].alias("first")).alias("place"),
        element_at(segment, -1)["number"].alias("last"),
    )


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, because `array_distinct` takes quadratic time on structs."""
    return bind(
        sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda item, index: ~item.eqNullSafe(get(ordered, index - 1))
        ),
    )


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by runs that are not the first occurrence of their content."""
    runs = with_salt(extensions, "place")
    occurrences = salted_aggregate(
        runs, "content", earliest=(F.min, col("place")), places=(F.sum, lit(1))
    )
    duplicates = runs.join(
        occurrences.filter(col("places") > 1), ["content", "salt"]
    ).filter(col("place") > col("earliest"))
    line_numbers = array_distinct(flatten(collect_set(sequence("place.first", "last"))))
    return duplicates.groupBy(col("place.doc").alias("doc")).agg(
        line_numbers.alias("repeated_lines")
    )
