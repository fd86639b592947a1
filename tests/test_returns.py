import pytest

from ordermill import schemas
from ordermill.errors import EmptyInputError, InvalidInputError
from ordermill.functions.text import RewriteRule
from ordermill.operators import service
from ordermill.plans import service_load
from ordermill.plans.reports import build_return_rate_report
from ordermill.queries import returns, returns_sql
from ordermill.sources import returns_tree
from ordermill.sources.csv_tables import read_published
from ordermill.sources.tables import read_table
from tests import brute_force
from tests.samples import (
    stored_header,
    stored_orders,
    make_workbook,
    make_workbook_from_xml,
)
from tests.support import (
    arrow_table,
    assert_tables_equal,
    read_published_csv,
    run_sql,
    table,
    collect_sorted_tuples,
)

PRODUCTS = [
    {"sku": "LMP-1", "model": "Lamp", "price": 50.0},
    {"sku": "LMP-1", "model": "Lamp II", "price": 25.0},
    {"sku": "FAN-1", "model": "Fan", "price": 100.0},
    {"sku": None, "model": "Unlisted", "price": 200.0},
]
DEFECTS = [RewriteRule(".*(dead|flat).*", "battery")]


@pytest.fixture
def products(spark):
    return table(spark, schemas.PRODUCTS, PRODUCTS)


@pytest.fixture
def tree(tmp_path):
    # Synthetic test data; one workbook is deliberately truncated.
    files = {
        "Acme, Ltd/RMA 2021Q3 (was 2020Q1).xlsx": make_workbook(
            ["LMP-1", "lamp", "1234 a12345", " DEAD,\n[swap]"]
        ),
        "Acme, Ltd/_2022Q1.xlsx": make_workbook(
            ["lmp-1", None, "1234 A12345", "rattles when shaken"],
            [],
            [None] * 4 + ["note"],
            ["FAN-1", "", 12345, None],
        ),
        "Acme, Ltd/cut 2021Q1.xlsx": make_workbook(["LMP-1"])[:200],
        "Acme, Ltd/2021Q1.xlsx.txt": b"Parcel follows.",
        "Acme, Ltd/old/2019Q1.xlsx": make_workbook(["LMP-1"]),
        "Zeta/claim 2021q1.xlsx": make_workbook(["LMP-1"]),
        "2021Q1.xlsx": make_workbook(["LMP-1"]),
    }
    for name, content in files.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "inbox")


def test_load_workbooks_writes_service_table_quarantine_and_checks(
    spark, tree, products, tmp_path
):
    output_dir = str(tmp_path / "service")
    cases_df = service_load.load_workbooks(tree, products, DEFECTS, output_dir)
    assert collect_sorted_tuples(cases_df.drop("distributor", "file", "defect")) == [
        (1, "LMP-1", "Lamp", "1234 A12345", "2021Q3", "battery\n[swap]", True, "swap"),
        (1, "lmp-1", None, "1234 A12345", "2022Q1", "rattles when shaken", False, None),
        (4, "FAN-1", "Fan", "12345", "2022Q1", None, False, None),
    ]
    assert_tables_equal(
        read_published(spark, output_dir, "service", schemas.SERVICE),
        cases_df.select(*schemas.SERVICE.names),
    )
    assert {
        row["file_path"]: row["reason"]
        for row in read_published_csv(spark, output_dir, "quarantine")
    } == {
        "returns/Acme, Ltd/cut 2021Q1.xlsx": "unreadable",
        "returns/Acme, Ltd/2021Q1.xlsx.txt": "not_workbook",
        "returns/Acme, Ltd/old/2019Q1.xlsx": "misplaced",
        "returns/Zeta/claim 2021q1.xlsx": "no_period",
        "returns/2021Q1.xlsx": "misplaced",
    }
    expected_skus_by_check = {
        "new": ["lmp-1", "FAN-1"],
        "sku_mismatch": ["lmp-1"],
        "bad_serial": ["FAN-1"],
        "duplicated_serial": ["LMP-1", "lmp-1"],
        "unclassified": ["FAN-1"],
        "badly_classified": ["lmp-1"],
    }
    for name, skus in expected_skus_by_check.items():
        assert [
            row["sku"]
            for row in read_published_csv(spark, output_dir, f"checks/{name}")
        ] == skus

    service_load.load_workbooks(tree, products, DEFECTS, output_dir)
    assert_tables_equal(service_load.read_service_table(spark, output_dir), cases_df)


def test_strict_load_writes_nothing_when_file_name_has_no_quarter(
    spark, tree, products, tmp_path
):
    output_dir = tmp_path / "service"
    with pytest.raises(InvalidInputError, match="2021q1"):
        service_load.load_workbooks(
            tree, products, DEFECTS, str(output_dir), strict=True
        )
    returns_df = table(
        spark,
        schemas.RETURN_ROWS,
        [{"folder": "Acme", "file_name": "2021Q5.xlsx", "row_no": 1}],
    )
    with pytest.raises(InvalidInputError, match="Acme/2021Q5"):
        service_load.load_returns(
            returns_df, products, DEFECTS, str(output_dir), strict=True
        )
    assert not output_dir.exists()

    assert service_load.load_returns(
        returns_df, products, DEFECTS, str(output_dir)
    ).isEmpty()
    assert [
        row["file_name"] for row in read_published_csv(spark, output_dir, "quarantine")
    ] == ["2021Q5.xlsx"]


def test_parse_workbooks_handles_all_cell_types(spark):
    shared_strings = "<si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b _x005F_x0041_</t></si>"
    rows_xml = (
        '<row r="3"><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>1.2E+11</v></c><c t="b"><v>1</v></c></row>'
        '<row><c r="B4"><v>2.5</v></c><c t="str"><f>A1</f><v>007</v></c><c r="D4" s="1"/><c r="AB4"><v>1</v></c></row>'
    )
    files = [
        {
            "file_path": "returns/Acme/2021Q1.xlsx",
            "content": make_workbook_from_xml(rows_xml, shared_strings),
        },
        {
            "file_path": "returns/Acme/2021Q2.xlsx",
            "content": make_workbook_from_xml(rows_xml),
        },
        {
            "file_path": "returns/Acme/2021Q3.xlsx",
            "content": make_workbook_from_xml(""),
        },
    ]
    parsed_df = returns_tree.parse_workbooks(table(spark, schemas.BINARY_FILES, files))
    assert collect_sorted_tuples(parsed_df, "return_period", "status") == [
        ("2021Q1", "ok"),
        ("2021Q2", "unreadable"),
        ("2021Q3", "ok"),
    ]
    assert collect_sorted_tuples(
        returns_tree.workbook_rows(parsed_df), "row_no", *schemas.SHEET_COLUMNS
    ) == [
        (3, "bold", "a\rb _x0041_", "120000000000", "TRUE"),
        (4, None, "2.5", "007", None),
    ]


def test_reads_products_from_xlsx_and_csv(spark, tmp_path):
    workbook = make_workbook(
        ["price", "note", "sku", "model"], [9.5, "new", "LMP-1", "Lamp"], [3]
    )
    (tmp_path / "list.xlsx").write_bytes(workbook)
    (tmp_path / "list.csv").write_text(
        "price,note,sku,model\r\n9.5,new,LMP-1,Lamp\r\n3,,,\r\n"
    )
    for name in ("list.xlsx", "list.csv"):
        products_df = read_table(spark, str(tmp_path / name), schemas.PRODUCTS)
        assert collect_sorted_tuples(products_df) == [
            (None, None, 3.0),
            ("LMP-1", "Lamp", 9.5),
        ]


def test_packed_workbook_queries_match_reference(spark, data_dir):
    rows, statuses = brute_force.read_workbooks(
        brute_force.read_packed_files(data_dir, "return_workbooks")
    )
    expected_rows = arrow_table(schemas.RETURN_ROWS, rows)
    actual_df = returns.return_workbooks_read(spark, data_dir).drop(
        "return_period", "processed"
    )
    assert_tables_equal(actual_df.toDF(*schemas.RETURN_ROWS.names), expected_rows)

    load_allowed = "no_period" not in statuses.values()
    validation_rows = collect_sorted_tuples(
        returns.return_files_gate(spark, data_dir),
        "file_path",
        "status",
        "load_allowed",
    )
    assert validation_rows == sorted(
        (path, status, load_allowed) for path, status in statuses.items()
    )

    expected = run_sql(data_dir, returns_sql.SERVICE_TABLE, return_rows=expected_rows)
    assert_tables_equal(returns.service_load_workbooks(spark, data_dir), expected)


def test_single_workbook_without_quarter_blocks_strict_load(spark, tree):
    validation_df = returns_tree.inspect_workbooks(
        returns_tree.load_returns_tree(spark, f"file:{tree}")
    )
    assert [row.load_allowed for row in validation_df.collect()] == [False] * 7


def test_check_results_are_sorted(spark, small_dir):
    periods = [
        row.return_period
        for row in returns.service_new_cases(spark, small_dir).collect()
    ]
    serials = [
        row.serial_number or ""
        for row in returns.service_duplicate_serials(spark, small_dir).collect()
    ]
    assert periods and periods == sorted(periods)
    assert serials and serials == sorted(serials)


def test_return_rates_are_weighted_by_price(spark, products):
    orders_df = stored_orders(
        spark,
        [
            stored_header("1", "2020-01-01", lineitem_quantity=10),
            stored_header("2", "2020-01-01", lineitem_quantity=5, lineitem_sku="FAN-1"),
            stored_header("3", "2015-12-31", lineitem_quantity=999),
            stored_header(
                "4", "2020-01-01", lineitem_quantity=4, billing_company="Beta"
            ),
            stored_header("5", "2020-01-01", billing_company="Never Returns"),
        ],
    )
    returned_items = [
        ("Acme", "2021Q1.xlsx", "LMP-1"),
        ("Acme", "_2021Q1.xlsx", "LMP-1"),
        ("Acme", "undated.xlsx", "LMP-1"),
        ("Beta", "2021Q1.xlsx", "LMP-1"),
        ("Beta", "2021Q2.xlsx", "FAN-1"),
    ]
    rows = [
        {"folder": folder, "file_name": name, "row_no": 1, "sku": sku}
        for folder, name, sku in returned_items
    ]
    cases_df = service.select_dated_returns(table(spark, schemas.RETURN_ROWS, rows))
    report = [
        tuple(row)
        for row in build_return_rate_report(orders_df, cases_df, products).collect()
    ]
    assert report == [
        (False, "Acme", 5.0),
        (False, "Beta", 25.0),
        (True, "--- Average ---", 15.0),
    ]

    no_returns_df = build_return_rate_report(
        orders_df, cases_df.filter("NOT processed"), products
    )
    assert collect_sorted_tuples(no_returns_df) == [(True, "--- Average ---", None)]
    with pytest.raises(EmptyInputError, match="products"):
        build_return_rate_report(orders_df, cases_df, products.limit(0))
