"""Test parsing of irregular HTML pages and idempotent loading. All pages are synthetic."""

from __future__ import annotations

import html

from buzztape.functions import markup
from buzztape.plans import orders
from tests.compare import assert_rows
from tests.helpers import NOON, evaluate

COMPLETE_ROW_HTML = """
    <td><span>1</span></td><td><span>ABC</span></td><td>Abc Corp</td>
    <td><span>+1.50</span> (2.00%)</td><td><span>1,234</span></td>
    <td><img title="60% Buys, 40% Sells"></td><td><span>823</span></td>
    <td><a title="Headline" href="/n/1">n</a></td>
"""


def page(page_id: int, page_html: str | None) -> dict:
    return {
        "page_id": page_id,
        "process_datetime": NOON,
        "url": "/top",
        "html": page_html,
    }


def build_order_table_html(*rows: str) -> str:
    body = "".join(f"<tr>{row}</tr>" for row in rows)
    return f'<table id="topOrdersTable"><tbody>{body}</tbody></table>'


def test_parses_complete_row_and_returns_null_for_invalid_cell(spark, tables):
    page_html = build_order_table_html(
        COMPLETE_ROW_HTML, COMPLETE_ROW_HTML.replace("1,234", "--")
    )
    link = "https://broker.example/n/1"
    assert_rows(
        orders.parse_order_table(spark, tables(order_pages=[page(7, page_html)])),
        [
            (
                7,
                1,
                NOON,
                "1",
                "ABC",
                "Abc Corp",
                1.5,
                0.02,
                1234,
                0.6,
                0.4,
                823,
                "Headline",
                link,
            ),
            (
                7,
                2,
                NOON,
                "1",
                "ABC",
                "Abc Corp",
                1.5,
                0.02,
                None,
                0.6,
                0.4,
                823,
                "Headline",
                link,
            ),
        ],
    )


def test_extracts_only_first_tbody_of_first_order_table(spark):
    def extract_rows(html_col):
        return markup.children(
            markup.extract_table_body(html_col, "topOrdersTable"), "tr"
        )

    nested_row = "<td><table><tbody><tr><td>x</td></tr></tbody></table></td>"
    cases = {
        build_order_table_html("a") + build_order_table_html("b"): ["a"],
        build_order_table_html("a").replace(
            "</table>", "<tbody><tr>b</tr></tbody></table>"
        ): ["a"],
        '<table id="topOrdersTable"></table>' + build_order_table_html("b"): None,
        f"<!-- {build_order_table_html('a')} -->{build_order_table_html('b')}": ["b"],
        f"<script>'{build_order_table_html('a')}'</script>{build_order_table_html('b')}": [
            "b"
        ],
        "<TABLE title='a>b' ID = topOrdersTable><TBODY class=x><TR>a<tr>b</TBODY>": [
            "a",
            "b",
        ],
        build_order_table_html("a").replace(" id=", " data-id="): None,
        build_order_table_html("a").replace("topOrdersTable", "topOrdersTable2"): None,
        build_order_table_html("a").replace("topOrdersTable", "toporderstable"): None,
        build_order_table_html(nested_row, "b"): [nested_row, "b"],
        build_order_table_html(): [],
        None: None,
    }
    assert evaluate(spark, list(cases), extract_rows) == list(cases.values())


def test_extracts_nested_and_empty_elements(spark):
    cases = {
        "<span>a<span>b</span>c</span><span>d</span>": "a<span>b</span>c",
        "<spanner>x</spanner><SPAN title='>'>1 < 2</SPAN>": "1 < 2",
        "<span></span>": "",
        "plain": None,
    }
    actual = evaluate(
        spark, list(cases), lambda value: markup.extract_first_element(value, "span")
    )
    assert actual == list(cases.values())


def test_extracts_attribute_from_first_element_only(spark):
    cases = {
        """<a data-title="x" alt='title="y"' TITLE = "it's > 5">""": "it's > 5",
        """<abbr title="x"></abbr><a href=/n title='say "hi"'/>""": 'say "hi"',
        "<a title=bare>": "bare",
        '<a title="">': "",
        '<a title="?a=1&copy=2&amp;b &amp c">': "?a=1&amp;copy=2&amp;b &amp c",
        '<a href="/n"></a><a title="second">': None,
    }
    actual = evaluate(
        spark,
        list(cases),
        lambda value: markup.extract_first_attribute(value, "a", "title"),
    )
    assert actual == list(cases.values())


def test_entities_are_decoded_once_matching_html_unescape(spark):
    texts = [
        "&amp;lt;b&amp;gt; &lt;b&gt;",
        "&nbsp;Soci&eacute;t&#233;&#xE9; &#128640;\n",
        "R&D & co &nosuchthing; &apos;&percnt;",
        "&#146; &#0; &#xD800; &#99999999;",
        "AT&amp T, AT&ampT &copy 2021 &#39s &#x41 &#146",
    ]
    assert evaluate(spark, texts, markup.plain_text) == [
        html.unescape(t).strip() for t in texts
    ]


def test_deeply_nested_html_preserves_all_rows(spark, tables):
    deep_table = (
        "<table><tbody><tr><td>" * 20 + "Deep" + "</td></tr></tbody></table>" * 20
    )
    deep_span = (
        "<span>" * 300 + "AB" + "</span>" * 300 + "<span title='<span>'>C</span>"
    )
    nested_row = COMPLETE_ROW_HTML.replace("Abc", deep_table + deep_table).replace(
        "ABC", deep_span
    )
    page_html = build_order_table_html(
        nested_row, COMPLETE_ROW_HTML, nested_row
    ).replace("<tbody>", f"{deep_table}<tbody>", 1)
    parsed_df = orders.parse_order_table(
        spark, tables(order_pages=[page(1, page_html + deep_table)])
    )
    assert_rows(
        parsed_df.select("row_no", "symbol", "company_name", "sell_order_quantity"),
        [
            (1, "ABC", "DeepDeep Corp", 823),
            (2, "ABC", "Abc Corp", 823),
            (3, "ABC", "DeepDeep Corp", 823),
        ],
    )


def test_large_page_is_fully_parsed(spark, tables):
    data_dir = tables(
        order_pages=[page(1, build_order_table_html(*[COMPLETE_ROW_HTML] * 5_000))]
    )
    assert (
        orders.parse_order_table(spark, data_dir).filter("sell_ratio = 0.4").count()
        == 5_000
    )


def test_order_pages_load_is_idempotent(spark, tables, tmp_path):
    overflow_row = COMPLETE_ROW_HTML.replace("823", "2,147,483,648")
    duplicate_key_row = COMPLETE_ROW_HTML.replace("ABC", "OLD")
    pages = [
        page(1, None),
        page(
            2,
            build_order_table_html(overflow_row, COMPLETE_ROW_HTML, duplicate_key_row),
        ),
    ]
    existing_rows = [{"process_datetime": NOON, "symbol": "OLD"}] * 2
    data_dir = tables(order_pages=pages, order_flow=existing_rows)
    for _ in range(2):
        loaded_df = orders.order_pages_load(spark, data_dir, output_dir=str(tmp_path))
        actual_df = loaded_df.select("symbol", "sell_order_quantity")
        assert_rows(actual_df, [("ABC", 823), ("OLD", None), ("OLD", None)])
        rejected_df = spark.read.parquet(f"{tmp_path}/rejected_rows")
        assert_rows(
            rejected_df.select("page_id", "row_no", "reason"), [(2, 1, "out_of_range")]
        )
