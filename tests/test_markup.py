"""Tests for parsing the first table in an HTML page. The malformed markup is synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from weirline.functions import markup as markup_module
from weirline.functions.markup import parse_first_table


def rows_of(html):
    return list(parse_first_table(html).rows())


@pytest.mark.parametrize(
    "html",
    [
        "",
        " \r\n",
        "exports/pending.html",
        "<table></table>",
        "<table>\n<tr><td>&nbsp;</td></tr> </table>",
        "<table style='color: red; display : none'><tr><td>a</table>",
        "<table><tr style=display:none><td>a</table>",
        "<table><style>td {}</style><!-- a --><script>b</script></table>",
        "<!-- <table><tr><td>a</table> -->",
        "<script>x = '<table><tr><td>a</table>'</script>",
    ],
)
def test_returns_none_without_usable_table(html):
    assert parse_first_table(html) is None


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("<TABLE><TR><TD>a<TD>b<TR><TD>c</TABLE>", [["a", "b"], ["c"]]),
        ("<table></table><table><tr><td>a</table><table><tr><td>b</table>", [["a"]]),
        (
            "<table style='display:none'><tr><td>a</table><table><tr><td>b</table>",
            [["b"]],
        ),
        ("<table title='a > b' data-style='display:none'><tr><td>a</table>", [["a"]]),
        (
            "<table><tfoot><tr><td>z</tfoot><tr><td>a<tbody><tr><td>b</table>",
            [["a"], ["b"], ["z"]],
        ),
        (
            "<table><caption>c<tr><th>h<tr><th>a<td>b<tr><th>c</table>",
            [["a", "b"], ["c"]],
        ),
        ("<table><thead><tr><td>h</thead><tr><th>a</table>", [["a"]]),
        ("<table><thead><th>h</th></thead><td>a</td></table>", [["a"]]),
        ("<table><tr><td>a<td style='display:none'>x<td>b</table>", [["a", "b"]]),
        (
            "<table><tr><td>a<i style='display:none'>x<i>y</i>z<br></i>b</table>",
            [["ab"]],
        ),
        (
            "<table><tr><td>a<img style='display:none'>b<p style='display:none'>x<p>c",
            [["abc"]],
        ),
        (
            "<table><tr><td>&nbsp;a&#47;b<br>c \n d\te&amp;lt; </table>",
            [["a/b c d\te&lt;"]],
        ),
        ("<table><tr><td>1 < 2 <3<!-- </table> --></table>", [["1 < 2 <3"]]),
        (
            "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>",
            [["abcd", "e"]],
        ),
        (
            "<table><tr><td colspan=2>a<td COLSPAN='x'>b<td colspan=0>c",
            [["a", "a", "b", "c"]],
        ),
        (
            "<table><tr><td>a<td rowspan=9>b<tr><td>c<td>d<tr>",
            [["a", "b"], ["c", "b", "d"], ["", "b"]],
        ),
        ("<table><tr><td background=img/>2.5</td><td/>1</table>", [["2.5", "1"]]),
        (
            "<table><td>2.5<i style='display&#58;none'>9</i><td colspan=&#50;>",
            [["2.5", "", ""]],
        ),
        (
            "<table><tr><td>a</b></span></th><td>b</td></td></tr></tr></table>",
            [["a", "b"]],
        ),
    ],
)
def test_parses_rows(html, rows):
    assert rows_of(html) == rows


def test_width_includes_header_rows():
    table = parse_first_table(
        "<table><tr><th colspan=4>title<tr><th>a<th>b<tr><td>1</table>"
    )
    assert (table.width(), table.header(), list(table.rows())) == (
        4,
        ["a", "b"],
        [["1"]],
    )
    assert table.damage is None
    assert parse_first_table("<table><tr><td>a</table>").header() is None


@pytest.mark.parametrize(
    ("html", "rows", "damage"),
    [
        ("<table><tr><td>a<td>21", [["a", "21"]], "cut_off"),
        ("<table><tr><td>a</td><td class='nu", [["a"]], "cut_off"),
        ("<table><tr><td>a</t", [["a"]], "cut_off"),
        ("<table><tr><td>a<", [["a"]], "cut_off"),
        ("<table><tr><td>a<!-- b", [["a"]], "cut_off"),
        (
            "<table><tr><td>a</tr><table><tr><td>b</table>",
            [["a"], ["b"]],
            "misnested_table",
        ),
    ],
)
def test_recovers_rows_from_malformed_markup(html, rows, damage):
    assert (rows_of(html), parse_first_table(html).damage) == (rows, damage)


def test_parses_pathological_markup_efficiently():
    huge_spans_html = (
        "<table>" + "<tr><td colspan=99999999999 rowspan=99999999999>a" * 20_000
    )
    assert parse_first_table(huge_spans_html).width(limit=3) is None
    assert parse_first_table(huge_spans_html[:4907]).width() == 100 * 99999999999
    assert (
        parse_first_table(f"<table><td colspan={'9' * 5000}>a").width() == 10**5000 - 1
    )
    assert parse_first_table("<table><td>&#" + "9" * 5000).width() == 1
    assert rows_of("<table><td>a" + "<b>" * 50_000 + "</i>" * 50_000) == [["a"]]
    assert rows_of("<table><td>a" + "<b x='" * 50_000) == [["a"]]


cells = st.builds(
    "<{} rowspan='{}' colspan={} {}>{}{}{}".format,
    st.sampled_from(["td", "TD", "th"]),
    st.integers(1, 3),
    st.sampled_from([1, 1, 2, 3, 1500]),
    st.sampled_from(["", "background=img/", "title='a>b'", "style=display&#58;none"]),
    st.text("ab <&\n\xa0é", max_size=6).map(escape),
    st.sampled_from(
        ["", "<br>x", "<b>y</b>", "<i style='display: none'>z</i>", "<!--<td>-->"]
    ),
    st.sampled_from(
        ["", "", "<b>" * 300 + "v<i style=display:none>w</i>" + "</b>" * 300]
    ),
) | st.text("ab &\n", max_size=4).map(escape).map("<td>{}</td>".format)
rows = st.builds(
    "<tr>{}{}".format,
    st.lists(cells, max_size=4).map("".join),
    st.sampled_from(["", "</tr>\n"]),
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(rows | st.sampled_from(["<thead>", "<tbody>", "<tfoot>"]), max_size=7))
def test_generated_tables_match_reference_parser(parts):
    html = f"<table>{''.join(parts)}</table>"
    table = parse_first_table(html)
    expected = plain.parse_table(html)
    if expected is None:
        assert table is None
    else:
        width, header = table.width(), table.header()
        assert width == expected[0]
        assert [row + [""] * (width - len(row)) for row in table.rows()] == expected[2]
        last_header = [] if header is None else [header + [""] * (width - len(header))]
        assert last_header == expected[1][-1:]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<table> </table> <tr> </tr> <td> </td> <th <thead> </tbody> <caption> <p> </p> <td/> "
            "<tr/> <table/> rowspan=2 style=display:none > < \" ' = a &amp; <!-- --> "
            "<script>".split()
        )
    )
)
def test_malformed_markup_never_raises(parts):
    table = parse_first_table(" ".join(["<table>", *parts]))
    assert table is None or all(len(row) <= table.width() for row in table.rows())


def test_flat_rows_use_fast_path_even_with_header_cell(monkeypatch):
    start_calls = []
    monkeypatch.setattr(
        markup_module._TableParser, "_start", lambda *args: start_calls.append(args)
    )
    rows_html = '<tr><td>a</td><td> b  c</td></tr>\n<tr><th scope="row">d</th><td>&lt;</td></tr>'
    assert list(parse_first_table(f"<table>{rows_html}</table>").rows()) == [
        ["a", "b c"],
        ["d", "<"],
    ]
    assert not start_calls
