"""Versioned tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed job leaves readers without a table,
and a job cannot read the table it is replacing. Here, every write goes to a folder that neither the current nor the
previous version uses, and a small numbered commit file then lists the folders that make up the table. A table that
is replaced daily therefore rotates through three folders. Each table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from placard.operators.joins import join_on
from placard.runtime.scratch import new_scratch_path
from placard.runtime.shared_path import SharedPath

Progress = int | str | list[str] | None


@dataclass(frozen=True)
class StagedFiles:
    """Files written to a warehouse but not yet committed to a table."""

    folder: str
    schema: StructType


@dataclass(frozen=True)
class _Commit:
    folders: list[str]
    schema: dict
    progress: Progress
    buckets: int | None = None


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Warehouse:
    """A folder of named tables. ``buckets`` sets a bucketed table's bucket count on its first write."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.buckets = buckets

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def table(
        self, name: str, schema: StructType | str | None = None, **options: str | None
    ) -> "Table":
        """Return the table ``name``. If ``schema`` is given, the table reads as empty until its first write."""
        return Table(self, name, schema, **options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def scan(self, staged_files: StagedFiles) -> DataFrame:
        return self.spark.read.schema(staged_files.schema).parquet(
            self.path(staged_files.folder)
        )

    def spare_folder(self, *names: str) -> str:
        """Return the first output folder not used by the last two versions of the given tables."""
        used = {
            folder.split("/")[1]
            for name in names
            for folder in self.table(name).recent_folders()
        }
        candidates = (f"{'+'.join(['rows', *names[1:]])}-{index}" for index in count())
        return (
            f"{names[0]}/{next(folder for folder in candidates if folder not in used)}"
        )

    def write_split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, StagedFiles]:
        """Stage files for several tables in a single pass over ``df``.

        ``destination`` gives each row's target table, and ``columns_by_table`` maps table names to their columns.
        """
        folder = self.spare_folder(*columns_by_table)
        writer = df.withColumn("destination", destination).write.partitionBy(
            "destination"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path(folder), "overwrite"
        )
        staged_by_table = {}
        for name, columns in columns_by_table.items():
            staged_files = StagedFiles(
                f"{folder}/destination={name}", df.select(*columns).schema
            )
            SharedPath(self.spark, self.path(staged_files.folder)).make_folder()
            staged_by_table[name] = staged_files
        return staged_by_table


class Table:
    """A table that supports atomic replace and append.

    Each commit can record ``progress``, such as a batch ID or a snapshot date. It is committed
    atomically with the data, so a restarted job knows exactly where to resume.

    A table can be bucketed by the hash of the ``bucket_by`` column. A job that touches only a few values of
    that column then reads and rewrites only the matching buckets.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str | None = None,
        bucket_by: str | None = None,
        file_format: str = "parquet",
    ):
        self._warehouse = warehouse
        self._schema = schema
        self._bucket_by = bucket_by
        self.file_format = file_format
        self.name = name

    def version(self) -> int:
        """Return the latest commit number. Commits are numbered consecutively, which allows a binary search."""
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._commit_file(mid).exists() else (low, mid)
        return low

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def progress(self) -> Progress:
        """Return the progress recorded by the latest commit, or None."""
        return self._commit(self.version()).progress

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [
            self._warehouse.path(folder)
            for folder in self._commit(self.version()).folders
        ]

    def recent_folders(self) -> set[str]:
        """Return the data folders of the current and previous versions, relative to the warehouse root."""
        version = self.version()
        return {
            *self._commit(version).folders,
            *self._commit(max(version - 1, 0)).folders,
        }

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        buckets = df.select(self._bucket(self._commit(self.version()))).distinct()
        return {bucket for (bucket,) in buckets.collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``buckets``. The result stays valid for two more commits."""
        spark = self._warehouse.spark
        commit = self._commit(self.version())
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        if schema is None:
            raise FileNotFoundError(
                f"There is no table {self.name!r} in {self._warehouse.root}"
            )
        if folders := [
            folder
            for folder in commit.folders
            if buckets is None or _parse_bucket_id(folder) in buckets
        ]:
            return spark.read.load(
                list(map(self._warehouse.path, folders)), self.file_format, schema
            )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with this table.
        return spark.createDataFrame([], schema).limit(0)

    def replace(
        self,
        data: DataFrame | StagedFiles,
        progress: Progress = None,
        buckets: Collection[int] | None = None,
    ) -> "Table":
        """Overwrite the whole table, or only the given ``buckets``, with ``data``."""
        return self._change(
            data,
            progress,
            lambda folder: buckets is not None
            and _parse_bucket_id(folder) not in buckets,
        )

    def append(
        self, data: DataFrame | StagedFiles, progress: Progress = None
    ) -> "Table":
        return self._change(data, progress, lambda folder: True)

    def _change(
        self,
        data: DataFrame | StagedFiles,
        progress: Progress,
        should_keep: Callable[[str], bool],
    ) -> "Table":
        version = self.version()
        head = self._commit(version)
        added = (
            [data.folder] if isinstance(data, StagedFiles) else self._write(data, head)
        )
        commit = _Commit(
            [*filter(should_keep, head.folders), *added],
            data.schema.jsonValue(),
            progress,
            head.buckets,
        )
        staging_path = self._file(f"draft-{uuid.uuid4().hex}.json")
        self._commit_file(version + 1).publish_text(
            json.dumps(asdict(commit)), staging_path
        )
        return self

    def _write(self, df: DataFrame, head: _Commit) -> list[str]:
        folder = self._warehouse.spare_folder(self.name)
        path = self._warehouse.path(folder)
        options = {"partitionOverwriteMode": "static", "ignoreNullFields": False}
        if not self._bucket_by:
            df.write.save(path, self.file_format, "overwrite", **options)
            return [folder]
        bucketed = df.withColumn("bucket", self._bucket(head)).hint(
            "rebalance", "bucket"
        )
        bucketed.write.save(path, self.file_format, "overwrite", "bucket", **options)
        entries = SharedPath(self._warehouse.spark, path).entry_names()
        return [f"{folder}/{entry}" for entry in entries if entry.startswith("bucket=")]

    def _bucket(self, commit: _Commit) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(commit.buckets))

    def _commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit(
                [], {}, None, self._warehouse.buckets if self._bucket_by else None
            )
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _commit_file(self, version: int) -> SharedPath:
        return self._file(f"commits/{version:010d}.json")

    def _file(self, relative_path: str) -> SharedPath:
        return SharedPath(
            self._warehouse.spark, self._warehouse.path(f"{self.name}/{relative_path}")
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports inserts, updates and deletes. It starts empty.

    An upsert writes only the changed rows, and readers merge them with the base rows. Once more than
    ``max_pending`` upserts accumulate, the table is compacted. If it is bucketed by the key column ``bucket_by``,
    only the buckets over that threshold are compacted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_pending: int = 16,
        bucket_by: str | None = None,
    ):
        self._log = warehouse.table(
            name, f"{schema}, deleted boolean, change_number int", bucket_by=bucket_by
        )
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._max_pending = max_pending
        self._is_split = bucket_by is not None

    def progress(self) -> Progress:
        return self._log.progress()

    def buckets_of(self, df: DataFrame) -> set[int]:
        return self._log.buckets_of(df)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        df = self._log.read(buckets)
        if self._log.version() > 1:
            pending = df.filter(col("change_number") > 0)
            latest = pending.groupBy(*self._keys).agg(
                max_by(struct(*df.columns), "change_number").alias("row")
            )
            unchanged = join_on(
                df.filter(col("change_number") == 0), pending, self._keys, "left_anti"
            )
            df = unchanged.unionByName(latest.select("row.*"))
        return df.filter(~col("deleted")).select(*self._columns)

    def upsert(self, changes: DataFrame, progress: Progress = None) -> None:
        """Upsert ``changes``, which must have at most one row per key.

        If ``changes`` has a ``deleted`` column, a true value deletes that key.
        """
        self._log.append(self._as_change(changes, self._log.version()), progress)
        folder_counts = Counter(
            _parse_bucket_id(folder) if self._is_split else 0
            for folder in self._log.folders()
        )
        if to_compact := {
            bucket
            for bucket, n_folders in folder_counts.items()
            if n_folders > 1 + self._max_pending
        }:
            buckets = to_compact if self._is_split else None
            self._log.replace(self._as_change(self.read(buckets), 0), progress, buckets)

    def _as_change(self, df: DataFrame, change_number: int) -> DataFrame:
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        return df.select(
            *self._columns,
            deleted.alias("deleted"),
            lit(change_number).alias("change_number"),
        )
