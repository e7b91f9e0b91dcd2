import pytest
from pyspark.sql import functions as F

from wlmlens.plans.versions import VersionedTable


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, day string, hour string")


def table(spark, path):
    return VersionedTable(spark, str(path), frame(spark, []).schema, ["day", "hour"])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


OLD = [(1, "a", "d1", "10:00"), (2, "b", "d1", "11:00"), (3, None, "d2", "10:00")]


def test_a_stopped_write_changes_nothing(spark, tmp_path, monkeypatch):
    t = table(spark, tmp_path / "t")
    assert rows(t.read()) == []
    t.write(frame(spark, OLD), marks={"loaded": "1"})
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)  # stops after all files are written
        with pytest.raises(ZeroDivisionError):
            t.write(frame(spark, [(9, "z", "d1", "10:00")]), replace=True, marks={"loaded": "2"})
    assert rows(t.read()) == OLD and t.state().marks == {"loaded": "1"}
    assert len(t.unused_folders()) == 1
    t.write(frame(spark, [(9, "z", "d1", "10:00")]), replace=True, marks={"loaded": "2"})
    assert rows(t.read()) == [*OLD[1:], (9, "z", "d1", "10:00")] and t.state().marks == {"loaded": "2"}


def test_reads_open_only_the_chosen_partitions(spark, tmp_path):
    t = table(spark, tmp_path / "t")
    t.write(frame(spark, OLD))
    t.write(frame(spark, OLD[:1]))
    chosen = t.read(lambda values: values["hour"] == "10:00")
    assert rows(chosen) == [OLD[0], OLD[0], OLD[2]]
    assert all("hour=10" in f for f in chosen.inputFiles()) and len(chosen.inputFiles()) == 3


def test_a_table_without_versions_is_taken_over(spark, tmp_path):
    frame(spark, OLD).write.partitionBy("day", "hour").parquet(str(tmp_path / "t"))
    t = table(spark, tmp_path / "t")
    assert rows(t.read()) == OLD
    t.write(frame(spark, [(4, "d", "d1", "10:00")]))
    t.write(frame(spark, [(3, "c", "d2", "10:00")]), replace=True)
    assert rows(t.read()) == [*OLD[:2], (3, "c", "d2", "10:00"), (4, "d", "d1", "10:00")]


def test_the_newest_row_of_a_key_counts(spark, tmp_path):
    t = table(spark, tmp_path / "t")
    t.write(frame(spark, OLD))
    t.write(frame(spark, [(1, "A", "d1", "10:00"), (5, "e", "d1", "10:00")]))
    want = [(1, "A", "d1", "10:00"), *OLD[1:], (5, "e", "d1", "10:00")]
    assert rows(t.read_newest(["k"])) == want
    assert t.compact(lambda values: values["day"] == "d1", unique=["k"]) == ["day=d1/hour=10%3A00"]
    assert t.compact(unique=["k"]) == []
    assert rows(t.read()) == want
    files = t.read(columns=["_metadata.file_path"]).groupBy("day", "hour").agg(F.count_distinct("file_path").alias("n"))
    assert {r.n for r in files.collect()} == {1}


def test_two_writers(spark, tmp_path):
    t = table(spark, tmp_path / "t")
    t.write(frame(spark, OLD))
    seen = t.state()
    t.write(frame(spark, [(4, "d", "d1", "10:00")]))
    t.write(frame(spark, [(5, "e", "d2", "10:00")]), replace=True, read_at=seen)  # another partition
    with pytest.raises(RuntimeError):
        t.write(frame(spark, [(6, "f", "d1", "10:00")]), replace=True, read_at=seen)
    assert rows(t.read()) == [*OLD[:2], (4, "d", "d1", "10:00"), (5, "e", "d2", "10:00")]
