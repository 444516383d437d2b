"""Stored tables: versions, merges, stopped writes."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starhouse import tables
from starhouse.tables import StoredTable

ROWS = "id long, v string, day string"


def frame(spark, rows):
    return spark.createDataFrame(rows, ROWS).withColumn("day", F.col("day").cast("date"))


def content(table):
    return sorted(((r["id"], r["v"], str(r["day"])) for r in table.read().collect()), key=str)


@pytest.fixture()
def table(spark, scratch):
    return StoredTable(spark, f"{scratch}/table", "day", ["id"], ["id"])


def test_merge_moves_keys_and_logs_them(spark, table):
    assert table.read() is None
    table.merge(frame(spark, [(1, "a", "2024-01-01"), (2, "a", "2024-01-02"), (3, "a", None)]))
    changes = table.merge(frame(spark, [(1, "b", "2024-01-02"), (4, "b", "2024-01-05"), (3, "b", "2024-01-05")]))
    assert {r["id"]: (r["was_held"], r["old_partition"]) for r in changes.collect()} == {
        1: (True, "2024-01-01"), 3: (True, tables.NO_VALUE), 4: (False, None)}
    now = [(1, "b", "2024-01-02"), (2, "a", "2024-01-02"), (3, "b", "2024-01-05"), (4, "b", "2024-01-05")]
    assert content(table) == now
    assert table.partitions_changed_since(1) == ["2024-01-01", "2024-01-02", "2024-01-05", tables.NO_VALUE]
    table.merge(frame(spark, []))
    assert content(table) == now and table.version()["number"] == 2
    assert table.read(number=1).count() == 3
    table.merge(frame(spark, [(2, "c", "2024-01-05")]))
    assert content(table) == [now[0], (2, "c", "2024-01-05"), *now[2:]]


def test_replacing_partitions_and_all(spark, table):
    table.replace(frame(spark, [(1, "a", "2024-01-01"), (2, "a", "2024-01-02")]))
    table.replace(frame(spark, [(5, "b", "2024-01-03")]), ["2024-01-02"], {"source": 4})
    assert content(table) == [(1, "a", "2024-01-01"), (5, "b", "2024-01-03")]
    assert table.version()["notes"] == {"source": 4}
    table.replace(table.read().where("id = 5"))
    assert content(table) == [(5, "b", "2024-01-03")]
    assert table.replace(frame(spark, [])).count() == 0
    table.merge(frame(spark, [(7, "c", "2024-01-09")]))
    assert content(table) == [(7, "c", "2024-01-09")]


def test_the_latest_row_wins_in_any_order(spark, scratch):
    rows = [(1, datetime.datetime(2024, 1, d), datetime.date(2024, 1, d)) for d in (2, 1, 3)]
    for name, order in (("a", rows), ("b", rows[::-1])):
        table = StoredTable(spark, f"{scratch}/{name}", "day", keys=["id"])
        for row in order:
            table.merge(spark.createDataFrame([row], "id long, at timestamp_ntz, day date"), order_by=["at"])
        assert [tuple(r) for r in table.read().collect()] == [rows[2]]


@pytest.mark.parametrize("stops_at", ["_write", "_commit"])
def test_a_stopped_write_leaves_the_old_table(spark, table, monkeypatch, stops_at):
    first, second = frame(spark, [(1, "a", "2024-01-01")]), frame(spark, [(1, "b", "2024-01-03"), (2, "b", "2024-01-01")])

    def stop(*args):
        if stops_at == "_write":
            getattr(StoredTable, "__write")(*args)  # all rows are there, and still nobody sees them
        raise RuntimeError("stopped")

    for rows, before in ((first, None), (second, [(1, "a", "2024-01-01")])):
        for write in (table.merge, table.replace):
            with monkeypatch.context() as patch:
                patch.setattr(StoredTable, "__write", StoredTable._write, raising=False)
                patch.setattr(StoredTable, stops_at, stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    write(rows)
            assert table.read() is None if before is None else content(table) == before
        table.merge(rows)
    assert content(table) == [(1, "b", "2024-01-03"), (2, "b", "2024-01-01")]


def test_two_writers_cannot_both_commit(spark, table):
    table.replace(frame(spark, [(1, "a", "2024-01-01")]))
    seen = table.version()
    table.replace(frame(spark, [(2, "b", "2024-01-01")]))
    rows = frame(spark, [(3, "c", "2024-01-01")])
    with pytest.raises(Exception, match="exist"):
        table._commit(seen, table._write(rows), rows.schema, None, None)
    assert content(table) == [(2, "b", "2024-01-01")]


def test_unpartitioned_tables(spark, scratch):
    table = StoredTable(spark, f"{scratch}/plain")
    table.replace(frame(spark, [(1, "a", None)]))
    table.replace(table.read().withColumn("v", F.lit("b")))
    assert content(table) == [(1, "b", "None")]


def test_a_day_takes_one_file_and_no_checksum_file(spark, table, scratch):
    table.put(frame(spark, [(1, "a", "2024-01-01"), (2, "a", "2024-01-02")]))
    files = [path.name for path in Path(scratch).glob("table/data/run=*/day=*/*")] + [
        path.name for path in Path(scratch).glob("table/data/run=*/day=*/.*")]
    assert len(files) == 2 and all(name.endswith(".parquet") for name in files)


def test_columns_added_after_dealing_are_stored(spark, table):
    rows = table.deal(frame(spark, [(1, "a", "2024-01-02"), (2, "a", "2024-01-01")]).drop("v"))
    table.put(rows.select("id", F.concat(F.lit("key "), "id").alias("v"), "day"), dealt=True)
    assert content(table) == [(1, "key 1", "2024-01-02"), (2, "key 2", "2024-01-01")]
    table.merge(frame(spark, [(2, "b", "2024-01-02")]))
    assert content(table) == [(1, "key 1", "2024-01-02"), (2, "b", "2024-01-02")]


def test_merge_adds_following_columns_after_rows_are_dealt(spark, table):
    """Hashed keys must not be in the rows that a merge sends around, and rows that stay keep theirs."""
    def complete(rows):
        return rows.select("id", F.sha2("v", 256).alias("hashed"), "v", "day")

    changes = table.merge(frame(spark, [(1, "a", "2024-01-01"), (2, "a", "2024-01-01")]), complete=complete)
    assert "hashed" not in changes.columns
    table.merge(frame(spark, [(1, "b", "2024-01-02")]), complete=complete)
    rows = table.read().withColumn("right", F.col("hashed") == F.sha2("v", 256)).orderBy("id").collect()
    assert [(r["id"], r["v"], str(r["day"]), r["right"]) for r in rows] == [
        (1, "b", "2024-01-02", True), (2, "a", "2024-01-01", True)]
    with pytest.raises(ValueError):
        table.merge(frame(spark, []), order_by=["v"], complete=complete)
