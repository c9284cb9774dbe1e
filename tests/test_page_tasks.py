"""Page parsing is batched and balanced across tasks. The markup is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import collect_multiset, create_df, page
from weirline import schemas
from weirline.functions import markup
from weirline.operators import html_tables, readings

FLAT_ROWS = [
    "<tr><td>a</td><td>{}</td></tr>\n",
    "<TR><TD>a\n  b<TD ALIGN=right>{}\n",
    '<tr> <th scope="row">a</th> <td class="num">\r\n {} </td> </tr>',
    "<tr><td>&nbsp;1&#47;2<br>&am<i>p;</i><td><span style='display: none'>x</span><b>{}</b></tr>",
]


@pytest.mark.parametrize("row", FLAT_ROWS)
@pytest.mark.parametrize("first", ["<th colspan=2>title", "<td>a<td rowspan=1500>b"])
def test_flat_rows_are_parsed_in_batches(monkeypatch, first, row):
    html = f"<table><tr>{first}</tr>{''.join(map(row.format, range(3000)))}</table>"
    original_clean, clean_calls = markup._clean, []
    monkeypatch.setattr(
        markup, "_clean", lambda text: clean_calls.append(text) or original_clean(text)
    )
    table, (width, _, expected_rows) = markup.parse_first_table(
        html
    ), plain.parse_table(html)
    assert table.width() == width
    assert [
        cells + [""] * (width - len(cells)) for cells in table.rows()
    ] == expected_rows
    assert len(clean_calls) < 10


@pytest.mark.parametrize(
    "text", ["a\0b", "&amp;&#" + "9" * 5000], ids=["null", "overlong"]
)
def test_special_characters_do_not_affect_other_cells(text):
    table = markup.parse_first_table(page((text, "&lt;"), ("c  d", "e")))
    assert list(table.rows()) == [[text, "<"], ["c d", "e"]]


def test_pages_in_one_partition_are_deduplicated_and_parsed_in_parallel(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(html_tables, "_ROWS_PER_PAGE", 4000, raising=False)
    n_partitions = spark.sparkContext.defaultParallelism
    pages_df = spark.range(2000 * n_partitions, numPartitions=n_partitions).filter(
        "id < 2000"
    )
    pages_df = pages_df.selectExpr(
        "1L AS run_id",
        "string(id % 1000) AS station_id",
        "'nivel' AS metric",
        "200 AS http_status",
        f"'{page(('a', 'b', 'c'))}' AS html",
        "string(NULL) AS fetch_error",
    )
    parsed_df = readings._page_rows(pages_df, create_df(spark, [], schemas.STATIONS))
    partition_sizes = collect_multiset(
        parsed_df.select(F.spark_partition_id())
    ).values()
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 200
