"""Parse a DataFrame of HTML pages into a DataFrame of table rows.

Pages are parsed per partition, and a page that landed multiple times is parsed once per task.
Spark cannot push filters or column pruning through these steps, so filter and select first.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from weirline.functions.markup import PageTable, parse_first_table
from weirline.operators.partitioning import estimate_skew, spread, task_count
from weirline.schemas import CELL_COLUMNS, PAGE_KEY
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

_CHUNK_SCHEMA = pa.schema(
    {
        "has_table": pa.bool_(),
        "n_cols": pa.int32(),
        "n_rows": pa.int32(),
        "damage": pa.string(),
        "first_row_no": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)
_LAYOUT_SCHEMA = pa.schema({"n_cols": pa.int32(), "header_text": pa.string()})
# Flush an output batch once it holds about this many cells.
_CELLS_PER_BATCH = 1 << 16
# When sizing tasks, count each page as this many rows.
_ROWS_PER_PAGE = 80

# Yields (cell count, record) tuples from a page's table.
_TableExtractor = Callable[[PageTable | None], Iterator[tuple[int, tuple]]]


def pages_with_html(pages: DataFrame) -> DataFrame:
    """Select the key and ``html`` of pages with non-null HTML, distributed across all cores."""
    return spread(pages.where(F.col("html").isNotNull()).select(*PAGE_KEY, "html"))


def table_rows(
    pages: DataFrame,
    width: int | None = None,
    only_damaged: bool = False,
    outer: bool = False,
) -> DataFrame:
    """Explode the first table in ``html`` into data rows: 0-based ``row_no`` and padded ``cells``.

    Each row also has its table's ``n_cols``, ``n_rows`` and ``damage``. Tables that do not match
    ``width``, or are undamaged when ``only_damaged`` is set, are skipped without expanding their
    spans. With ``outer``, a page without rows yields one row with null ``cells``. That row reports
    ``has_table``, and its ``n_cols`` is null if the table was missing or skipped.
    """
    chunks = _parse_pages(
        pages,
        partial(_row_chunks, width=width, only_damaged=only_damaged),
        _CHUNK_SCHEMA,
    )
    explode = F.posexplode_outer if outer else F.posexplode
    padding = F.array_repeat(F.lit(""), F.col("n_cols") - F.size("cells"))
    return (
        chunks.select(
            *chunks.drop("rows").columns, explode("rows").alias("row_no", "cells")
        )
        .withColumn("row_no", F.col("first_row_no") + F.col("row_no"))
        .withColumn("cells", F.concat("cells", padding))
        .drop("first_row_no")
    )


def deduplicated_page_rows(
    pages: DataFrame, width: int | None = None, outer: bool = False
) -> DataFrame:
    """Return the :func:`table_rows` of each page, deduplicated by page key.

    Pages are repartitioned first, since highly compressed files produce uneven input splits.
    Duplicates of a page go to the same task, which parses only the first. This avoids buffering or
    shuffling the rows, which far outnumber the pages. Hot keys are deduplicated map-side first.
    """
    hot_key_hashes, n_pages = estimate_skew(pages, PAGE_KEY)
    is_hot_key = F.xxhash64(*PAGE_KEY).isin(hot_key_hashes)
    n_tasks = task_count(pages.sparkSession, n_pages * _ROWS_PER_PAGE)
    rows = table_rows(
        pages.where(~is_hot_key).repartition(n_tasks, *PAGE_KEY), width, outer=outer
    )
    if not hot_key_hashes:
        return rows
    # Deduplicate hot keys after parsing to avoid sorting their HTML.
    hot_key_rows = table_rows(pages.where(is_hot_key), width, outer=outer)
    return rows.unionByName(hot_key_rows.dropDuplicates([*PAGE_KEY, "row_no"]))


def distinct_table_rows(pages: DataFrame, width: int | None = None) -> DataFrame:
    """Return the data rows of each distinct landed page, optionally filtered by table ``width``."""
    html_pages = pages.where(F.col("html").isNotNull()).select(*PAGE_KEY, "html")
    return deduplicated_page_rows(html_pages, width).select(
        *PAGE_KEY, "row_no", "cells"
    )


def table_layouts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its table's ``n_cols`` and its last header row joined by ``|``."""
    return _parse_pages(pages, _extract_layout, _LAYOUT_SCHEMA)


def bind_columns(
    rows: DataFrame, column_names: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Expand ``cells`` into named columns by position, ignoring the header text."""
    cell_columns = {
        name: F.get("cells", position) for position, name in enumerate(column_names)
    }
    return rows.withColumns(cell_columns).drop("cells")


def _parse_pages(
    pages: DataFrame, describe: _TableExtractor, found: pa.Schema
) -> DataFrame:
    passthrough = pages.drop("html")
    schema = StructType([*passthrough.schema, *from_arrow_schema(found)])
    binary_pages = pages.select(*passthrough.columns, F.col("html").cast("binary"))
    return binary_pages.mapInArrow(
        partial(_parse_batches, describe=describe, found=found), schema
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], describe: _TableExtractor, found: pa.Schema
) -> Iterator[pa.RecordBatch]:
    seen_keys = set()
    for batch in batches:
        passthrough = batch.drop_columns(["html"])
        html_column = batch["html"]
        records = []
        n_cells = 0
        for page_index, page_key in enumerate(
            zip(*batch.select(PAGE_KEY).to_pydict().values())
        ):
            if page_key in seen_keys:
                continue
            seen_keys.add(page_key)
            html = (html_column[page_index].as_py() or b"").decode(errors="replace")
            for record_size, record in describe(parse_first_table(html)):
                records.append((page_index, *record))
                if (n_cells := n_cells + record_size) >= _CELLS_PER_BATCH:
                    yield _build_output_batch(passthrough, records, found)
                    records, n_cells = [], 0
        if records:
            yield _build_output_batch(passthrough, records, found)


def _build_output_batch(
    passthrough: pa.RecordBatch, records: list[tuple], found: pa.Schema
) -> pa.RecordBatch:
    page_indices, *columns = zip(*records)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, found)]
    column_names = passthrough.schema.names + found.names
    return pa.RecordBatch.from_arrays(
        passthrough.take(list(page_indices)).columns + arrays, column_names
    )


def _row_chunks(
    table: PageTable | None, width: int | None, only_damaged: bool
) -> Iterator[tuple[int, tuple]]:
    should_extract = table is not None and (table.damage or not only_damaged)
    n_cols = table.width(limit=width) if should_extract else None
    if n_cols is None or width not in (None, n_cols):
        yield 0, (table is not None, None, None, None, None, None)
        return
    n_rows = len(table.body) + len(table.foot)
    rows = table.rows()
    chunk_size = _CELLS_PER_BATCH // max(n_cols, 1) + 1
    for first_row_no in range(0, max(n_rows, 1), chunk_size):
        chunk = list(islice(rows, chunk_size))
        yield len(chunk) * n_cols, (
            True,
            n_cols,
            n_rows,
            table.damage,
            first_row_no,
            chunk,
        )


def _extract_layout(table: PageTable | None) -> Iterator[tuple[int, tuple]]:
    if table is not None:
        n_cols, header = table.width(), table.header()
        cells = [] if header is None else header + [""] * (n_cols - len(header))
        yield len(cells), (n_cols, "|".join(cells))
