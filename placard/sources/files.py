"""Distributed operations to list, read, write and move individual files.

Spark's writers generate their own file names and its readers skip empty files, but landing folders and
exports need every file under its exact name. Paths are relative to a ``root`` on any file system that
Arrow supports.
"""

import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placard.operators.partitioning import (
    create_single_row_df,
    repartition_across_cores,
)
from placard.runtime.scratch import materialize
from placard.runtime.session import temporary_settings
from placard.runtime.shared_path import SharedPath

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STAGING_FOLDER = "_drafts"
_ROWS_PER_BATCH = 10_000
# Limit the batch size: a Python worker holds several copies of each batch, and one row can contain an entire file.
# Files above the limit are still passed intact.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Maximum number of folders a task lists per tree. The rest are repartitioned for the next pass.
FOLDERS_PER_LISTING = 32


class _FileSystemClient:
    """A per-task file system client that resolves paths relative to a root URI."""

    def __init__(self, uri: str):
        if uri.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def entries(self, path: str) -> Iterator[dict]:
        """Iterate over a folder's direct children, if it exists. Local folders are scanned lazily."""
        folder = f"{self._root}/{path}".rstrip("/")
        if isinstance(self._files, fs.LocalFileSystem):
            children = (
                (entry.name, entry.is_dir())
                for entry in (os.scandir(folder) if os.path.isdir(folder) else ())
            )
        else:
            file_infos = self._files.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            children = ((entry.base_name, not entry.is_file) for entry in file_infos)
        return (
            {"path": posixpath.join(path, name), "is_folder": is_folder}
            for name, is_folder in children
        )

    def read(self, path: str) -> bytes:
        with self._files.open_input_stream(
            f"{self._root}/{path}", compression=None
        ) as stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        staging_path = f"{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            self._place_for(staging_path), compression=None
        ) as stream:
            stream.write(content)
        self._files.move(f"{self._root}/{staging_path}", self._place_for(path))

    def move(self, source: str, target: str) -> None:
        # On a task retry, some files may already have been moved.
        if self._files.get_file_info(f"{self._root}/{source}").is_file:
            self._files.move(f"{self._root}/{source}", self._place_for(target))

    def _place_for(self, path: str) -> str:
        full_path = f"{self._root}/{path}"
        self._files.create_dir(posixpath.dirname(full_path))
        return full_path


def _flat_map_rows(
    df: DataFrame, root: str, schema: str, func: Callable[..., Iterable[dict]]
) -> DataFrame:
    """Apply ``func(client, **row)`` to each row and flatten the results into a DataFrame."""
    uri = SharedPath(df.sparkSession, root).qualified()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = _FileSystemClient(uri)
        for batch in batches:
            for row in batch.to_pylist():
                results = iter(func(client, **row))
                while chunk := list(islice(results, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path`` of each folder directly under ``root``."""
    entries = _flat_map_rows(
        create_single_row_df(spark, path=""),
        root,
        "path string, is_folder boolean",
        _FileSystemClient.entries,
    )
    return entries.where("is_folder").select("path")


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """Recursively list the folders in the ``path`` column and return the ``path`` of each file.

    Listing is eager and runs in passes with a shuffle between them, so a large tree is spread across many tasks.
    """
    max_folders = FOLDERS_PER_LISTING

    def walk_tree(client: _FileSystemClient, path: str) -> Iterator[dict]:
        queue = [path]
        for parent in queue:
            for entry in client.entries(parent):
                if entry["is_folder"] and len(queue) < max_folders:
                    queue.append(entry["path"])
                else:
                    yield entry

    listings: list[DataFrame] = []
    while not listings or not folders.isEmpty():
        repartitioned = repartition_across_cores(folders.select("path"), "path")
        listings.append(
            materialize(
                _flat_map_rows(
                    repartitioned, root, "path string, is_folder boolean", walk_tree
                )
            )
        )
        folders = listings[-1].where("is_folder")
    return reduce(DataFrame.union, listings).where("NOT is_folder").select("path")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` and binary ``content`` of each file."""

    def read(client: _FileSystemClient, path: str) -> Iterator[dict]:
        yield {"path": path, "content": client.read(path)}

    return _flat_map_rows(
        repartition_across_cores(files.select("path"), "path"),
        root,
        "path string, content binary",
        read,
    )


def write_files(files: DataFrame, root: str) -> int:
    """Atomically write each row's ``content`` to its ``path``, and return the number of files written."""

    def write(client: _FileSystemClient, path: str, content: bytes) -> Iterator[dict]:
        client.write(path, content)
        yield {"path": path}

    with temporary_settings(files.sparkSession, _SMALL_BATCH_SETTINGS):
        return _flat_map_rows(
            files.select("path", col("content").cast("binary")),
            root,
            "path string",
            write,
        ).count()


def move_files(moves: DataFrame, root: str) -> int:
    """Move each file from its ``path`` to its ``target``, and return the number of moves.

    ``moves`` must not depend on a live listing of the files being moved. The result of ``list_files`` is
    materialized, so it is safe to use.
    """

    def move(client: _FileSystemClient, path: str, target: str) -> Iterator[dict]:
        client.move(path, target)
        yield {"path": target}

    return _flat_map_rows(
        repartition_across_cores(moves.select("path", "target"), "path"),
        root,
        "path string",
        move,
    ).count()
