import math
import random
import re

import pytest
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.errors import InvalidInputError
from ordermill.functions import order_fields, return_fields
from ordermill.functions.numbers import normal_cdf, parse_as
from ordermill.functions.periods import Calendar, DateRange, period_label
from ordermill.functions.text import RewriteRule, apply_rewrite_rules, strip
from ordermill.operators import exports
from tests.samples import day, export_file, export_header, export_line
from tests.support import table, collect_sorted_tuples

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def evaluate(spark, function, values, data_type=schemas.TEXT) -> list:
    df = table(
        spark, schemas.build_schema(x=data_type), [{"x": value} for value in values]
    )
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_maps(spark, function, expected: dict, data_type=schemas.TEXT) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_rewrite_rule_applies_only_if_original_text_matches(spark):
    rules = [RewriteRule("a", "b"), RewriteRule("b", "c")]
    assert_maps(
        spark,
        lambda text: apply_rewrite_rules(text, rules),
        {"a": "b", "a b": "c c", "x": "x", "": "", None: None},
    )


def test_replacements_are_literal(spark):
    assert_maps(
        spark,
        lambda text: apply_rewrite_rules(text, [RewriteRule("(x)", r"$1 \1")]),
        {"axb": r"a$1 \1b"},
    )


def test_rewrite_rules_match_python_regex_on_random_text(spark):
    rules = [
        RewriteRule(".*(ab|ca).*", "bb"),
        RewriteRule(".*bc", "a"),
        RewriteRule(".*?cc", "é"),
        RewriteRule("^a+$", "c"),
        RewriteRule(r"\w\sb", "-"),
        RewriteRule(".*aa|b ", ""),
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbcc \n\ré" + NO_BREAK_SPACE, k=rng.randrange(14)))
        for _ in range(2000)
    ]

    def rewrite_in_python(original: str) -> str:
        text = original
        for rule in rules:
            text = (
                re.sub(rule.regex, rule.replacement, text)
                if re.search(rule.regex, original)
                else text
            )
        return text

    assert evaluate(spark, lambda text: apply_rewrite_rules(text, rules), texts) == [
        rewrite_in_python(text) for text in texts
    ]


def test_rewrite_handles_long_text_and_many_rules(spark):
    rules = [RewriteRule(f"^name {n}$", f"<{n}>") for n in range(600)] + [
        RewriteRule(".*(dead|flat).*", "power")
    ]
    long_text = "x" * 300_000
    expected = {"name 599": "<599>", long_text: long_text, long_text + " dead": "power"}
    assert_maps(spark, lambda text: apply_rewrite_rules(text, rules), expected)


def test_rejects_invalid_regex_on_construction():
    with pytest.raises(InvalidInputError):
        RewriteRule("(", "x")
    with pytest.raises(InvalidInputError):
        exports.OrderRules(channels=["["])


def test_strip_handles_unicode_whitespace(spark):
    assert_maps(
        spark,
        strip,
        {f"\t{NO_BREAK_SPACE}a  b \n": "a  b", "  ": "", "a": "a", None: None},
    )


def test_local_date(spark):
    expected = {
        "2022-07-05 23:59:59 -0900": day("2022-07-05"),
        "2022-07-05": day("2022-07-05"),
        "2022-07-05\tnoon": day("2022-07-05"),
        "0000-01-01": None,
        **dict.fromkeys(
            [
                "2022-02-30 10:00",
                "2022-7-5",
                "2022-07-05T10:00",
                " 2022-07-05",
                "9/14/2022",
                "",
                None,
            ]
        ),
    }
    assert_maps(spark, order_fields.local_date, expected)


def test_parse_as_returns_null_for_invalid_numbers(spark):
    doubles = {
        "1.5": 1.5,
        "-2": -2.0,
        "1e3": 1000.0,
        **dict.fromkeys(["tbd", "NaN", "Infinity", "5f", "1,5"]),
    }
    assert_maps(spark, lambda text: parse_as(text, schemas.DOUBLE), doubles)
    assert_maps(
        spark,
        lambda text: parse_as(text, schemas.LONG),
        {"007": 7, "2.5": None, "9" * 30: None},
    )


def test_serial_formats(spark):
    valid = [
        "1234 A12345",
        "1234XX É12345-B",
        f"1234{NO_BREAK_SPACE}_12345",
        "12S012345",
        "12SO12345",
    ]
    invalid = [" 1234 A12345", "1234A12345", "12S112345", "N/A", "", None]
    assert_maps(
        spark,
        return_fields.is_bad_serial,
        {**dict.fromkeys(valid, False), **dict.fromkeys(invalid, True)},
    )


def test_defect_tags_match_greedily_within_a_line(spark):
    expected = {
        "a [b] c [d]": "b] c [d",
        "[a\nb] [c]": "c",
        "[a\rb]": "a\rb",
        "[]": None,
        "none": None,
        None: None,
    }
    assert_maps(spark, return_fields.defect_tags, expected)


def test_normal_cdf_is_accurate_in_the_tails(spark):
    points = [step / 4 for step in range(-48, 25)] + [-3.0001, -2.9999]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert evaluate(spark, normal_cdf, points, schemas.DOUBLE) == pytest.approx(
        expected, rel=1e-11, abs=0
    )


@pytest.mark.parametrize(
    ("period", "labels"),
    [
        ("M", ["2019-11", "2019-12", "2020-01", "2020-02"]),
        ("Q", ["2019Q4", "2020Q1"]),
        ("Y", ["2019", "2020"]),
    ],
)
def test_calendar_includes_partial_periods(spark, period, labels):
    calendar = Calendar(DateRange.of("2019-11-30", "2020-02-01"), period)
    boundary_labels = {calendar.dates.start: labels[0], calendar.dates.end: labels[-1]}
    assert calendar.labels() == labels
    assert_maps(
        spark, lambda date: period_label(date, period), boundary_labels, schemas.DATE
    )
    assert_maps(
        spark,
        lambda _: calendar.label_at(calendar.position_of("x")),
        boundary_labels,
        schemas.DATE,
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(InvalidInputError):
        DateRange.of("2020-02-01", "2020-01-31")


def test_header_labels(spark):
    rows = export_file(
        "US.csv",
        1,
        export_header("#1", tags="trade SHOW, Distributor", billing_country="CA"),
        export_header("#2", tags="distributor, scheduled", billing_country="us"),
        export_header("#3", tags="RMA - distributor"),
        export_header("#4", tags="DISTRIBUTOR, trade"),
        export_header("#5"),
        export_line("#5", tags="distributor"),
    )
    labelled_df = exports.with_header_labels(
        table(spark, schemas.EXPORT_ROWS, rows), ["Trade Show", "Trade", "EDU"]
    )
    assert collect_sorted_tuples(
        labelled_df, "row_no", "region", "distributor", "channel"
    ) == [
        (1, "NAM", True, "Trade Show"),
        (2, "INT", True, "EDU"),
        (3, None, True, "HQ"),
        (4, None, False, None),
        (5, None, False, None),
        (6, None, None, None),
    ]


@pytest.mark.parametrize(
    ("distributors_only", "private_buyer"),
    [(False, ("Kim", "B2B")), (True, (None, "DIR"))],
)
def test_missing_company_falls_back_to_billing_name(
    spark, distributors_only, private_buyer
):
    headers = [
        export_header("#1", billing_name=" Acme ", tags="Distributor"),
        export_header("#2", billing_name="Kim"),
        export_header("#3"),
    ]
    df = table(spark, schemas.EXPORT_ROWS, export_file("US.csv", 1, *headers))
    actual = collect_sorted_tuples(
        exports.with_company(df, [], distributors_only),
        "row_no",
        "billing_company",
        "source",
    )
    assert actual == [(1, "Acme", "B2B"), (2, *private_buyer), (3, None, None)]


def test_derived_line_columns(spark):
    rows = export_file(
        "US.csv",
        1,
        export_line("#1", lineitem_name="Lamp - red-XL"),
        export_line("#1", lineitem_name="Lamp", lineitem_quantity=0),
        export_line("#1", lineitem_name=None, lineitem_discount=None),
    )
    lines_df = exports.with_derived_line_columns(
        table(spark, schemas.EXPORT_ROWS, rows)
    )
    assert collect_sorted_tuples(
        lines_df, "row_no", "lineitem_model", "lineitem_amount", "lineitem_unit_price"
    ) == [
        (1, "Lamp ", 16.0, 8.0),
        (2, "Lamp", -4.0, None),
        (3, None, None, None),
    ]
