"""Text expressions: Unicode-aware stripping, regex matching and ordered rewrite rules."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from ordermill.errors import InvalidInputError
from ordermill.functions.arrays import bind, nested_literal

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def validate_pattern(pattern: str) -> None:
    """Validate a regex on the driver, so an invalid pattern fails fast instead of failing a task mid-job."""
    try:
        re.compile(pattern)
    except (re.error, TypeError) as error:
        raise InvalidInputError(
            f"{pattern!r} is not a regular expression: {error}"
        ) from error


@dataclass(frozen=True)
class RewriteRule:
    """A rule that replaces matches of `regex` with the literal string `replacement`."""

    regex: str
    replacement: str

    def __post_init__(self) -> None:
        validate_pattern(self.regex)


def to_spark_pattern(pattern: str) -> str:
    """Adapt a user-supplied regex for Spark, enabling Unicode character classes and LF-only line terminators.

    A leading `.*` can only match from the start of a line or the end of the previous match. Anchoring it there does
    not change the results, and reduces a failed search on a long text from quadratic to linear time.
    """
    anchor = r"(?:\G|(?<=\n))" if re.match(r"\.\*(?![?+])", pattern) else ""
    return f"(?dU){anchor}{pattern}"


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match of the pattern, or null."""
    # `regexp_substr` would run the search twice.
    return get(regexp_extract_all(text, lit(to_spark_pattern(pattern)), 0), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes plain spaces."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def apply_rewrite_rules(text: Column, rules: Sequence[RewriteRule]) -> Column:
    """Apply rewrite rules in order.

    A rule applies only if its pattern matches the original text. It then replaces all matches in the output of the
    preceding rules, so one rule's replacement never triggers another rule.

    The match conditions form a flat array, which keeps the expression tree shallow for any number of rules.
    """
    if not rules:
        return text
    patterns = [to_spark_pattern(rule.regex) for rule in rules]
    pattern_array = nested_literal(patterns, "array<string>")
    replacements = nested_literal(
        [re.sub(r"[\\$]", r"\\\g<0>", rule.replacement) for rule in rules],
        "array<string>",
    )

    def apply_matching_rules(original: Column) -> Column:
        matched_indices = array(
            *[
                when(original.rlike(pattern), index)
                for index, pattern in enumerate(patterns)
            ]
        )
        return aggregate(
            array_compact(matched_indices),
            original,
            lambda acc, index: regexp_replace(
                acc, pattern_array[index], replacements[index]
            ),
        )

    return bind(
        text,
        lambda original: when(original.isNotNull(), apply_matching_rules(original)),
    )
