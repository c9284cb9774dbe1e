"""Utilities for processing text in Python workers in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

CHUNK_SIZE = 1 << 20


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Replace ``column`` with the columns returned by ``func``, as declared in ``output_ddl``.

    ``func`` takes one chunk of values and returns a sequence of the same length per output column.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column, chunk_size):
            result = chunk
            for field, values in zip(arrow_schema, func(chunk[column]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result.remove_column(chunk.schema.get_field_index(column))

    return df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *output_schema])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``size`` bytes or elements of ``column``."""
    release_memory()
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_balanced_ranges(
            length_fn(values).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers do not stay at peak usage."""
    # Arrow's default allocator retains tens of megabytes even after release_unused().
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of similar total size, each exceeding ``limit`` by at most one item."""
    total = max(int(sizes.sum()), 1)
    n_ranges = -(-total // limit)
    range_ids = (np.cumsum(sizes) - sizes) * n_ranges // total
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert list ``offsets`` to the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
