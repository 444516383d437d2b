"""Stored tables that go from one whole version to the next.

Parquet folders have no transactions: a job that overwrites one and stops half-way
leaves neither the old table nor the new.  Here every write goes to a new folder,
and a small numbered version file, created last and at once, names the folders
in force.  Readers take the greatest number, so they find the old table or the
new one and never a part.  A stopped write is simply run again.

Layout under a table's path::

    versions/00000007.json         schema, folders in force and notes of version 7
    data/run=<id>/[<column>=<value>/]   rows of one write, by partition
    keys/run=<id>/                 keys and partition of the same rows
    changes/run=<id>/              rows of one merge, with the partition each key was in before

A merge replaces whole partitions, so a version takes every partition from one
write.  Partitions left without rows drop out of the version; nothing is deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.operators.cleaning import dedup_latest

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING = threading.Lock()  # the setting belongs to the session, which threads share

# On local disks, Hadoop starts a process for each new file to set its mode, and writes a checksum file beside it.
# A table of thousands of days spends half its write on that.  Other file systems ignore these options.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# Hashed keys are Base64 text: Zstandard stores them in three quarters of the bytes, Snappy in all.
SMALL_FILES = {"compression": "zstd"}


class StoredTable:
    """A table at ``path``, optionally partitioned by one column of dates or whole numbers.

    ``cluster_by`` sorts rows inside partitions, so that file statistics can skip
    row groups.  ``keys`` name a row; merges need them and leave each key once.
    ``lookups`` are further columns by which :meth:`rows_of` finds rows.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None,
                 cluster_by: Sequence[str] = (), keys: Sequence[str] = (), lookups: Sequence[str] = ()):
        self.spark, self.path = spark, path.rstrip("/")
        self.partition_by, self.cluster_by = partition_by, list(cluster_by)
        self.keys, self.lookups = list(keys), list(lookups)

    # ---- reading ---------------------------------------------------------------

    def version(self, number: int | None = None) -> dict | None:
        """The version in force, or an earlier one by number; ``None`` if there is none."""
        if number is None:
            number = max((int(name[:8]) for name in _names(self.spark, f"{self.path}/versions") if name[0] != "."),
                         default=None)
        return None if number is None else json.loads(_read_text(self.spark, self._version_file(number)))

    def read(self, partitions: Iterable[str] | None = None, number: int | None = None) -> DataFrame | None:
        """The table, or some of its ``partitions`` (as text); ``None`` before the first write."""
        version = self.version(number)
        return None if version is None else self._rows(version, partitions)

    def _rows(self, version: dict, partitions: Iterable[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        wanted = None if partitions is None else set(partitions)
        paths, stale = [], {}
        for run, parts in version["runs"].items():
            root = f"{self.path}/data/run={run}"
            if wanted is None and len(parts["stale"]) <= len(parts["kept"]):
                paths.append(root)
                stale[run] = parts["stale"]
            else:
                paths += [f"{root}/{self.partition_by}={v}" for v in parts["kept"] if wanted is None or v in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        with _few_listing_tasks(self.spark):
            rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return self._in_force(rows, stale).select(schema.names)

    def _in_force(self, rows: DataFrame, stale: dict[str, list[str]]) -> DataFrame:
        """Without the partitions that a later write has replaced."""
        for run, values in stale.items():
            if values:
                rows = rows.where(~((F.col("run") == run) & self._partition().isin(values)))
        return rows

    def _partition(self) -> Column:
        return F.coalesce(F.col(self.partition_by).cast("string"), F.lit(NO_VALUE))

    def partitions_changed_since(self, number: int | None) -> list[str]:
        """Partitions that were written, replaced or left empty after version ``number`` (``None``: all)."""
        now = {v: run for run, parts in self.version()["runs"].items() for v in parts["kept"]}
        then = {} if number is None else {
            v: run for run, parts in self.version(number)["runs"].items() for v in parts["kept"]}
        return sorted(v for v in now.keys() | then.keys() if now.get(v) != then.get(v))

    def rows_of(self, ids: DataFrame) -> DataFrame:
        """All rows with one of the ``ids``, whose columns are keys or lookups.

        The index tells which partitions hold them, and only those are read.
        """
        version = self.version()
        held = self._key_index(version).join(ids, ids.columns, "left_semi").select("old_partition").distinct()
        rows = self._rows(version, [r[0] for r in held.collect()])
        return rows.join(ids, ids.columns, "left_semi").select(rows.columns)

    def partitions(self) -> list[str]:
        """Partition values in force as text, read off the version without touching data."""
        return sorted(v for parts in (self.version() or {"runs": {}})["runs"].values() for v in parts["kept"])

    def newest_partition(self) -> str | None:
        """The greatest partition value but NULL."""
        return max((v for v in self.partitions() if v != NO_VALUE), default=None)

    # ---- writing ---------------------------------------------------------------

    def deal(self, rows: DataFrame) -> DataFrame:
        """Deal rows to tasks and sort them as the table stores them.

        Columns that follow from others, such as hashed keys, are best added
        afterwards, so that they need not cross the network; pass ``dealt`` then.
        """
        if self.partition_by is None:
            return rows
        order = [self.partition_by, *self.cluster_by]
        # A fixed number of tasks: adaptive execution would put small data into one, which then creates all files in turn.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)

    def replace(self, rows: DataFrame, partitions: Iterable[str] | None = None, notes: dict | None = None,
                dealt: bool = False) -> DataFrame:
        """Put ``rows`` in place of the whole table, or of the given ``partitions`` only.

        ``rows`` may be computed from the table itself.  Returns the new table.
        """
        self.put(rows, partitions, notes, dealt)
        return self.read()

    def put(self, rows: DataFrame, partitions: Iterable[str] | None = None, notes: dict | None = None,
            dealt: bool = False) -> None:
        """As :meth:`replace`, for callers that do not read the new table: listing its folders takes a while."""
        version = self.version()
        self._commit(version, self._write(rows if dealt else self.deal(rows)), rows.schema, partitions, notes)

    def merge(self, batch: DataFrame, order_by: Sequence[str] | None = None, tie_breakers: Sequence[str] = (),
              notes: dict | None = None, complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Insert or update rows by key, wherever the table holds the key; nothing else is deleted.

        With ``order_by``, a stored and an incoming row of a key compete, and the
        greatest stays (``order_by``, then ``tie_breakers``, NULL lowest), so arrival
        order does not matter.  Only partitions that receive rows or held the
        batch's keys are rewritten.  Returns the batch with ``was_held`` and
        ``old_partition`` (as text) of each row, as kept under ``changes``.

        ``complete`` adds columns that follow from others, such as hashed keys, to
        rows that lie where they are stored, so that those never cross the network.
        It does not go with ``order_by``, under which whole rows compete.
        """
        if complete and order_by is not None:
            raise ValueError("rows that compete must be complete")
        if order_by is not None:
            batch = dedup_latest(batch, self.keys, order_by, tie_breakers)
        version, run = self.version(), uuid.uuid4().hex
        if version is None:
            changes = batch.withColumns({"was_held": F.lit(False), "old_partition": F.lit(None).cast("string")})
        else:
            held = self._key_index(version).select(*self.keys, "old_partition", F.lit(True).alias("was_held"))
            changes = batch.join(held, self.keys, "left").withColumn("was_held", F.coalesce("was_held", F.lit(False)))
        changes.write.parquet(f"{self.path}/changes/run={run}")
        changes = self.spark.read.schema(changes.schema).parquet(f"{self.path}/changes/run={run}")
        batch = changes.select(batch.columns)
        touched = [r[0] for r in changes.select(F.explode(F.array(self._partition(), "old_partition")))
                   .where("col is not null").distinct().collect()]
        if version is not None and not touched:
            return changes
        if complete:
            rows, stay = complete(self.deal(batch)), None
            if version is not None and set(touched) & set(self.partitions()):
                stay = self._rows(version, touched).join(batch.select(self.keys), self.keys, "left_anti")
                stay = self.deal(stay.select(rows.columns))
            self._commit(version, self._write(rows, run, stay), rows.schema, touched, notes)
            return changes
        merged = batch
        if version is not None:
            held, ids = self._rows(version, touched), batch.select(self.keys)
            if order_by is not None:
                merged = dedup_latest(held.join(ids, self.keys, "left_semi").unionByName(batch), self.keys, order_by,
                                      tie_breakers)
            merged = merged.unionByName(held.join(ids, self.keys, "left_anti")).select(batch.columns)
        self._commit(version, self._write(self.deal(merged), run), merged.schema, touched, notes)
        return changes

    def _write(self, rows: DataFrame, run: str | None = None, more: DataFrame | None = None) -> str:
        """Write dealt rows, and ``more`` with the same columns, to a new folder that no version names yet."""
        run = run or uuid.uuid4().hex
        path = f"{self.path}/data/run={run}"
        if self.partition_by is None:
            rows.write.options(**SMALL_FILES).parquet(path)
            return run
        for part in [rows] if more is None else [rows, more]:
            (part.write.mode("append").options(**PLAIN_LOCAL_FILES, **SMALL_FILES).partitionBy(self.partition_by)
             .parquet(path))
        if self.keys:
            with _few_listing_tasks(self.spark):
                written = self.spark.read.schema(rows.schema).parquet(path)
            (written.select(*self.keys, *self.lookups, self.partition_by).repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
             .write.parquet(f"{self.path}/keys/run={run}"))
        return run

    def _key_index(self, version: dict) -> DataFrame:
        """Keys and lookups in force with their partition as text: far fewer bytes and files than the table itself."""
        schema = StructType.fromJson(version["schema"])
        schema = StructType([schema[name] for name in [*self.keys, *self.lookups, self.partition_by]])
        paths = [f"{self.path}/keys/run={run}" for run in version["runs"]]
        if not paths:
            rows = self.spark.createDataFrame([], schema)
        else:
            rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/keys").parquet(*paths)
            rows = self._in_force(rows, {run: parts["stale"] for run, parts in version["runs"].items()})
        return rows.select(*self.keys, *self.lookups, self._partition().alias("old_partition"))

    def _commit(self, version: dict | None, run: str, schema: StructType, partitions: Iterable[str] | None,
                notes: dict | None) -> None:
        """Create the next version file; fails if another writer was first."""
        written = []
        if self.partition_by is not None:
            written = [name.split("=", 1)[1] for name in _names(self.spark, f"{self.path}/data/run={run}") if "=" in name]
        replaced = set(written) | set(partitions or ())
        runs = {}
        if version is not None and partitions is not None:
            for old, parts in version["runs"].items():
                kept = [v for v in parts["kept"] if v not in replaced]
                if kept:
                    runs[old] = {"kept": kept, "stale": sorted(set(parts["stale"]) | (set(parts["kept"]) - set(kept)))}
        if written or self.partition_by is None:
            runs[run] = {"kept": sorted(written), "stale": []}
        number = version["number"] + 1 if version else 1
        _write_once(self.spark, self._version_file(number),
                    json.dumps({"number": number, "schema": schema.jsonValue(), "runs": runs,
                                "notes": {**(version or {}).get("notes", {}), **(notes or {})}}))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Spark lists many folders with a task for each, which takes longer than listing them in a few."""
    with _LISTING:
        before = spark.conf.get(LISTING_TASKS, None)
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
        try:
            yield
        finally:
            spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(target)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    files, target = _file_system(spark, folder)
    if not files.exists(target):
        return []
    return [status.getPath().getName() for status in files.listStatus(target)]


def _read_text(spark: SparkSession, path: str) -> str:
    files, target = _file_system(spark, path)
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole and at once; an error if it exists."""
    files, target = _file_system(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, options)
