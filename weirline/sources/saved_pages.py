"""Read and write saved pages, laid out as ``<run>/id=<station>&tipo=<metric>.html``.

Station and metric are percent-encoded, so any ID produces a single safe file name.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, islice
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.partitioning import spread
from weirline.schemas import PAGE_KEY
from weirline.session import ship_with_tasks, shuffle_partitions
from weirline.storage.folders import Folder

ship_with_tasks(__name__)

_PAGE_PATH_PATTERN = r"/(-?\d+)/id=([^/&]*)&tipo=([^/&]*)\.html\z"
_SPLITS_PER_TASK = 64
_SMALL_FILE_COUNT_THRESHOLD = 1000
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20


def save_pages(pages: DataFrame, folder: str) -> None:
    """Write each successfully fetched page as a UTF-8 file, skipping existing files."""
    successful_pages = pages.filter(
        (F.col("http_status") == 200)
        & F.col("fetch_error").isNull()
        & F.col("html").isNotNull()
    )
    target = Folder(pages.sparkSession, folder)
    target.create()
    write_partition = partial(_write_files, uri=target.uri)
    spread(successful_pages.select(*PAGE_KEY, "html")).mapInArrow(
        write_partition, "n_pages bigint"
    ).count()


def read_saved_pages(
    spark: SparkSession, folder: str, runs: Iterable[int] | None = None
) -> DataFrame:
    """Read saved pages in the landing schema, listing only the folders for ``runs`` if given.

    Empty and unrelated files are skipped. Spark's file reader keeps an entry for every file on
    the driver, so a mounted folder with many files is listed and read on the executors instead.
    """
    source, subpaths = Folder(spark, folder), [""]
    if runs is not None:
        subpaths = [
            f"/{run}"
            for run in sorted(set(map(str, runs)).intersection(source.names()))
        ]
    local_paths = _resolve_local_paths(source, subpaths)
    if any(islice(_find_html_files(local_paths), _SMALL_FILE_COUNT_THRESHOLD, None)):
        return _files_to_pages(_load_files_on_executors(spark, local_paths))
    files = spark.read.format("binaryFile").load(
        [f"{folder}{subpath}" for subpath in subpaths],
        recursiveFileLookup=True,
        pathGlobFilter="*.html",
    )
    # Spark packs only a few dozen small files into a task, too few to amortize its startup cost.
    n_tasks = files.rdd.getNumPartitions() // _SPLITS_PER_TASK
    return _files_to_pages(files).coalesce(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )


def _files_to_pages(files: DataFrame) -> DataFrame:
    run_id, station_id, metric = (
        F.regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    pages = files.select(
        run_id.try_cast("bigint").alias("run_id"),
        F.try_url_decode(station_id).alias("station_id"),
        F.try_url_decode(metric).alias("metric"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("html"),
        F.lit(None).cast("string").alias("fetch_error"),
    )
    return pages.dropna(subset=PAGE_KEY)


def _resolve_local_paths(folder: Folder, subpaths: list[str]) -> list[bytes]:
    """Return local paths for ``subpaths``, or an empty list if the folder is missing or remote."""
    if not folder.exists() or urlsplit(uri := folder.uri).scheme != "file":
        return []
    return [f"{uri.removeprefix('file:')}{subpath}".encode() for subpath in subpaths]


def _load_files_on_executors(spark: SparkSession, folders: list[bytes]) -> DataFrame:
    """Load each HTML file's ``path`` and ``content`` on the executors, shuffling only the paths."""
    sc = spark.sparkContext
    folders_rdd = sc.parallelize([(folder,) for folder in folders], len(folders))
    paths = spark.createDataFrame(folders_rdd, "path binary").mapInArrow(
        _list_files, "path binary"
    )
    n_tasks = max(shuffle_partitions(spark), sc.defaultParallelism)
    return paths.repartition(n_tasks, "path").mapInArrow(
        _read_files, "path binary, content binary"
    )


def _find_html_files(folders: Iterable[bytes]) -> Iterator[bytes]:
    """Recursively yield HTML file paths, skipping hidden and in-progress entries as Spark does."""
    for folder in filter(os.path.isdir, folders):
        with os.scandir(folder) as entries:
            for entry in entries:
                name = entry.name
                is_hidden = name.startswith(b".") or (
                    name.startswith(b"_") and b"=" not in name
                )
                if is_hidden or name.endswith(b"._COPYING_"):
                    continue
                if entry.is_dir():
                    yield from _find_html_files([entry.path])
                elif name.endswith(b".html") and entry.is_file():
                    yield entry.path


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for paths in batched(
            _find_html_files(batch["path"].to_pylist()), _PATHS_PER_BATCH
        ):
            yield pa.record_batch({"path": paths})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files, n_bytes = [], 0
        for path in batch["path"].to_pylist():
            with open(path, "rb", buffering=0) as file:
                if content := file.read():
                    files.append({"path": path, "content": content})
            if (n_bytes := n_bytes + len(content)) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files)
                files, n_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    if urlsplit(uri).scheme == "file":
        filesystem = fs.LocalFileSystem()
        root = uri.removeprefix("file:")
    else:
        filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for run_id in batch["run_id"].unique().to_pylist():
            filesystem.create_dir(f"{root}/{run_id}")
        for run_id, station_id, metric, html in zip(*batch.to_pydict().values()):
            name = f"id={quote(station_id, safe='')}&tipo={quote(metric, safe='')}.html"
            if filesystem.get_file_info(f"{root}/{run_id}/{name}").is_file:
                continue
            # Tasks can fail or run twice, so write to a temporary file and rename it when complete.
            temp_path = f"{root}/{run_id}/.{uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(html.encode())
            filesystem.move(temp_path, f"{root}/{run_id}/{name}")
        yield pa.record_batch({"n_pages": [batch.num_rows]})
