"""A store of Parquet tables with atomic multi-table commits.

Data files are immutable and always written to new folders. A commit is a small, versioned manifest
that lists the folders of every table. Readers use the latest version, so they never see a partial
run, and an interrupted run leaves only unreferenced files::

    <store>/_commits/0000000002.json
    <store>/calls/write=<id>/call_date=2024-02-01/part-*.parquet
    <store>/calls_superseded/write=<id>/part-*.parquet
    <store>/ingestion_log/write=<id>/part-*.parquet

Updates are merge-on-read: a replaced row stays in its file until compaction, and a tombstone in the
corresponding ``_superseded`` table hides it from readers. A store supports one writer at a time.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringledger.schema import ddl
from ringledger.sources.files import FileSystem, batched_listing

# Partition values as they appear in folder names, such as yyyy-MM-dd, or NULL_PARTITION for null.
Partitions = Collection[str]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Enough shuffle partitions that high-volume dates rarely collide. Spark then coalesces and splits them by size.
_WRITE_BUCKETS = 512


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, and optional partition and key columns.

    The partition column is either a date or the hash of the key modulo ``buckets``. Bucketing limits
    a key lookup to one partition.
    """

    name: str
    columns: Mapping[str, str]
    partition: str | None = None
    key: str | None = None
    buckets: int | None = None

    @property
    def superseded(self) -> "Table":
        """The tombstone table, which identifies each replaced row by its key and original write ID."""
        return Table(
            f"{self.name}_superseded",
            {self.key: self.columns[self.key], "made_by": "string"},
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the partition column for a bucketed table."""
        return df.withColumn(
            self.partition, F.pmod(F.xxhash64(self.key), F.lit(self.buckets))
        )

    def distinct_partitions(self) -> Column:
        """Return an aggregate of the distinct partition values, bounded by the number of dates or buckets."""
        return F.collect_set(self.partition_text())

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count rows per partition value."""
        return dict(
            df.groupBy(self.partition)
            .count()
            .select(self.partition_text(), "count")
            .collect()
        )

    def partition_text(self) -> Column:
        """Return a row's partition value as it appears in the folder name."""
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(NULL_PARTITION))


class CommitConflict(RuntimeError):
    """Another writer committed first. None of this transaction's changes are visible; retry it."""


class Snapshot:
    """All tables in a store as of one commit. ``thinned`` lists the ``folders`` that contain superseded rows."""

    def __init__(
        self,
        store: "Store",
        version: int,
        folders: dict[str, list[str]],
        marks: dict[str, int],
        thinned: dict[str, list[str]] | None = None,
    ):
        self.store = store
        self.version = version
        self.folders = folders
        self.marks = marks
        self.thinned = thinned or {}
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self.folders

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not self.folders.get(table.name)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. A missing table reads as empty."""
        folders = self._folders(table, partitions)
        tombstoned_folders = set(self.thinned.get(table.name, ()))
        df = self._scan(
            table, [folder for folder in folders if folder not in tombstoned_folders]
        )
        if folders_to_filter := [
            folder for folder in folders if folder in tombstoned_folders
        ]:
            df = df.unionByName(
                self.without_superseded(table, self._scan(table, folders_to_filter))
            )
        return df.drop("write")

    def read_files(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        """Like ``read``, but include superseded rows and each row's write ID in the ``write`` column."""
        return self._scan(table, self._folders(table, partitions))

    def without_superseded(self, table: Table, df: DataFrame) -> DataFrame:
        """Filter superseded rows out of a ``read_files`` result."""
        if not self.thinned.get(table.name):
            return df
        tombstones = self.read(table.superseded).toDF("_key", "_write")
        is_superseded = F.col(table.key).eqNullSafe(F.col("_key")) & (
            F.col("write") == F.col("_write")
        )
        return df.join(tombstones, is_superseded, "left_anti")

    def count(self, table: Table) -> Column:
        """Return a scalar subquery for the row count, which needs only the Parquet footers."""
        count = self.read_files(table).agg(F.count("*")).scalar()
        return (
            count - self.count(table.superseded)
            if self.thinned.get(table.name)
            else count
        )

    def added(self, table: Table) -> DataFrame:
        """Read only the rows that this commit wrote to a table."""
        folders = [
            folder
            for folder in self._folders(table)
            if folder.startswith(self._write_prefix)
        ]
        return self._scan(table, folders).drop("write")

    @property
    def _write_prefix(self) -> str:
        return f"write=v{self.version}-"

    def _folders(self, table: Table, partitions: Partitions | None = None) -> list[str]:
        folders = self.folders.get(table.name, [])
        return [
            folder
            for folder in folders
            if partitions is None or partition_of(folder) in partitions
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = tuple(f"{self.store.path}/{table.name}/{folder}" for folder in folders)
        spark = self.store.spark
        columns = {**table.columns, "write": "string"}
        if not paths:
            typed_nulls = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return spark.range(1).selectExpr(*typed_nulls).filter("false")
        if paths not in self._scans:
            reader = spark.read.schema(ddl(columns)).option(
                "basePath", f"{self.store.path}/{table.name}"
            )
            with batched_listing(spark):
                self._scans[paths] = reader.parquet(*paths).selectExpr(*columns)
        return self._scans[paths]


class Transaction(Snapshot):
    """Pending changes to a snapshot. A transaction reads its own writes; others see them only after ``commit``."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        written = self._write(table, df)
        self.folders[table.name] = [*self._folders(table), *written]

    def replace(
        self, table: Table, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions."""
        written = self._write(table, df)
        dropped = set(self._folders(table, partitions))
        self.folders[table.name] = [
            *(folder for folder in self._folders(table) if folder not in dropped),
            *written,
        ]
        if table.name in self.thinned:
            self._set_thinned(table, set(self.thinned[table.name]) - dropped)

    def supersede(self, table: Table, df: DataFrame) -> DataFrame:
        """Tombstone rows from ``read_files`` in a keyed table without rewriting it, and return their keys."""
        observation = Observation()
        folder = F.concat(
            F.lit("write="),
            "write",
            F.lit(f"/{table.partition}="),
            table.partition_text(),
        )
        tombstones = df.observe(
            observation, F.collect_set(folder).alias("folders")
        ).withColumnRenamed("write", "made_by")
        self.append(table.superseded, tombstones)
        keys = self._scan(
            table.superseded, self._folders(table.superseded)[-1:]
        ).select(table.key)
        self._set_thinned(
            table, {*self.thinned.get(table.name, ()), *observation.get["folders"]}
        )
        return keys

    def commit(self) -> None:
        """Commit all changes atomically."""
        try:
            manifest = json.dumps(
                {"folders": self.folders, "marks": self.marks, "thinned": self.thinned}
            )
            self.store.files.create_text(self.store.commit_path(self.version), manifest)
        except FileExistsError as error:
            raise CommitConflict(
                f"Version {self.version} of {self.store.path} exists already."
            ) from error

    def _set_thinned(self, table: Table, folders: set[str]) -> None:
        self.thinned[table.name] = sorted(folders)
        if not folders:
            self.folders[table.superseded.name] = []

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        path = self.store.files.new_folder_path(
            f"{self.store.path}/{table.name}", self._write_prefix
        )
        folder = path.rpartition("/")[2]
        df = df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            ]
        )
        if table.partition is None:
            df.write.parquet(path)
            return [folder]
        # Rebalance so that a low-volume date gets one file and a high-volume date is split across tasks.
        df.hint("rebalance", _WRITE_BUCKETS, table.partition).write.partitionBy(
            table.partition
        ).parquet(path)
        return [f"{folder}/{name}" for name in self.store.files.names(path)]


class Store:
    """A set of tables under one root path. The path does not need to exist before the first commit.

    Once a commit has been seen or ``known_version`` is given, the store probes forward instead of listing commits.
    """

    def __init__(self, spark: SparkSession, path: str, known_version: int = 0):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark)
        self._known_version = known_version

    def commit_path(self, version: int) -> str:
        """Return the path of a commit's manifest."""
        return f"{self.path}/_commits/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest commit version, starting at 1, or 0 if there are no commits."""
        if not self.files.exists(self.commit_path(self._known_version)):
            names = self.files.names(f"{self.path}/_commits")
            self._known_version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self.files.exists(self.commit_path(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (the latest by default), isolated from later commits."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self.files.read_text(self.commit_path(version)))
        )

    def begin(self) -> Transaction:
        """Begin a transaction for the next version, based on the latest commit."""
        latest = self.snapshot()
        return Transaction(
            self, latest.version + 1, latest.folders, latest.marks, latest.thinned
        )

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table, partitions)

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite one table and commit."""
        txn = self.begin()
        txn.replace(table, df)
        txn.commit()


def partition_of(folder: str) -> str:
    """Extract the partition value from a partition folder's name."""
    return folder.rpartition("=")[2]
