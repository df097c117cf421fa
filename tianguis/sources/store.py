"""Tables that grow between runs, as a series of complete Parquet snapshots.

A snapshot is never changed once written.  An upsert writes a new snapshot
folder and only then records it in the manifest table, so a reader
(or a restart after a failure) always finds the latest complete snapshot.
The first snapshot may be any existing table, such as ``stored_listings``.

A run that only adds rows does not rewrite the store: it writes its new rows as a
delta folder and then records the delta, so the store is the latest snapshot
plus the deltas recorded after it.  After ``MOST_DELTAS`` of them the store is
written as a new snapshot, so a read never has to list more.  Every write has
a folder of its own; what a failed run wrote is not recorded and never read.

Snapshots of a table with keys are bucketed by them and sorted within each bucket.  New rows are
then compared with the stored ones without moving the store: only the new rows are shuffled to
its buckets.  Spark knows buckets only for tables in its catalog, so a session that needs them
names the snapshot there, as an external table over the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tianguis import schemas
from tianguis.sources.sinks import written_rows
from tianguis.sources.tables import path_exists

MOST_DELTAS = 50
SNAPSHOTS = "snapshot long, folder string, buckets int"
DELTAS = "delta string, folder string, after_snapshot long"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + list(parts))


def _table_name(folder: str) -> str:
    return "snapshot_" + folder.rpartition("/")[2]


class GrowingTable:
    """Snapshots and deltas under ``root``, each recorded in a manifest table once it is complete.

    ``condense`` may drop rows that later ones replace when the deltas become a new snapshot.
    ``keys`` are the columns that snapshots are bucketed by, into as many buckets as the session
    has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 condense: Callable[[DataFrame], DataFrame] = lambda rows: rows, keys: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.condense = condense
        self.keys = keys

    def _manifest(self, name: str, schema: str) -> DataFrame:
        """A manifest table; empty as long as nothing is recorded."""
        path = _join(self.root, name)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else \
            self.spark.createDataFrame([], schema)

    def _record(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).write.mode("append").parquet(_join(self.root, name))

    def _write_snapshot(self, rows: DataFrame) -> tuple[str, int | None]:
        """Write ``rows`` to a new folder; its path below the root, and its number of buckets."""
        name = uuid.uuid4().hex
        folder, rows = f"snapshots/{name}", rows.select(*self.schema.fieldNames())
        if not self.keys:
            rows.write.parquet(_join(self.root, folder))
            return folder, None
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Rows are dealt to tasks as they are to buckets, so every bucket is one file.
        rows.repartition(buckets, *self.keys).write.format("parquet").bucketBy(buckets, *self.keys).sortBy(*self.keys) \
            .option("path", _join(self.root, folder)).saveAsTable(_table_name(folder))
        return folder, buckets

    def _snapshot(self, folder: str, buckets: int | None) -> DataFrame:
        """A snapshot, with its buckets where it has some."""
        path = _join(self.root, folder)
        if not buckets or not self.keys:
            return self.spark.read.schema(self.schema).parquet(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        keys, quoted = ", ".join(f"`{k}`" for k in self.keys), path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {_table_name(folder)} ({columns}) USING parquet "
                       f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
        return self.spark.table(_table_name(folder))

    def _latest(self) -> tuple[int, str | None, int | None]:
        """Number, folder and buckets of the latest complete snapshot; 0 and None for a new store."""
        row = self._manifest("manifest", SNAPSHOTS).agg(F.max(F.struct("snapshot", "folder", "buckets")).alias("s")).first()
        return tuple(row["s"]) if row["s"] else (0, None, None)

    def latest_number(self) -> int | None:
        """Number of the latest complete snapshot, or None for a new store."""
        return self._latest()[0] or None

    def _deltas(self, number: int) -> list[str]:
        """Folders of the deltas recorded after snapshot ``number``."""
        rows = self._manifest("delta_manifest", DELTAS).filter(F.col("after_snapshot") >= number)
        return sorted(r["folder"] for r in rows.select("folder").collect())

    def _read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[_join(self.root, f) for f in folders])

    def read(self) -> DataFrame:
        """The latest complete snapshot with its recorded deltas; empty for a new store."""
        number, snapshot, buckets = self._latest()
        deltas = self._deltas(number)
        if snapshot and not deltas:
            return self._snapshot(snapshot, buckets)
        folders = ([snapshot] if snapshot else []) + deltas
        return self._read_folders(folders) if folders else self.spark.createDataFrame([], self.schema)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose keys are not stored yet; rows with a null key are among them."""
        number, snapshot, buckets = self._latest()
        deltas = self._deltas(number)
        for part in ([self._snapshot(snapshot, buckets)] if snapshot else []) + ([self._read_folders(deltas)] if deltas else []):
            rows = rows.join(part.select(*self.keys), list(self.keys), "left_anti")
        return rows

    def append(self, rows: DataFrame, name: str) -> int:
        """Write ``rows`` as delta ``name``, then record it; returns how many rows were written.

        A recorded name is not written again.
        """
        if not self._manifest("delta_manifest", DELTAS).filter(F.col("delta") == name).isEmpty():
            return 0
        number = self._latest()[0]
        folder = f"deltas/{uuid.uuid4().hex}"
        count = written_rows(rows.select(*self.schema.fieldNames()), lambda df: df.write.parquet(_join(self.root, folder)))
        self._record("delta_manifest", DELTAS, (name, folder, number))
        if len(self._deltas(number)) >= MOST_DELTAS:
            self.commit(self.condense(self.read()))
        return count

    def commit(self, snapshot: DataFrame) -> int:
        """Write ``snapshot`` as the next snapshot, then record it in the manifest."""
        number = self._latest()[0] + 1
        self._record("manifest", SNAPSHOTS, (number, *self._write_snapshot(snapshot)))
        return number

    def initialise(self, table: DataFrame) -> int:
        """Make ``table`` the first snapshot of a new store."""
        if self.latest_number() is not None:
            raise RuntimeError(f"store at {self.root} already has snapshots")
        return self.commit(table)


class ListingStore(GrowingTable):
    """The stored listings under ``root``, bucketed by channel, market and key."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.STORED_LISTINGS, keys=("channel", "market", "channelItemId"))
