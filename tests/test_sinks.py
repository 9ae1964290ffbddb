"""Tables that are updated in place: interrupted changes, replays, growing schemas, clean-up."""

import pytest
from pyspark.sql import functions as F

from shelfsync.operators.schema_evolution import SchemaConflict
from shelfsync.session import new_work_dir
from shelfsync.sinks import parquet as sink


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(spark, values="(1, 'a', 0), (2, 'b', 1), (3, 'c', NULL)"):
    path = f"{new_work_dir(spark, 'table')}/items"
    sink.replace_table(spark, path, spark.sql(f"SELECT * FROM VALUES {values} AS t(id, name, part)"), ["part"])
    return path


def test_upsert_replaces_keys_and_leaves_other_partitions(spark):
    path = _table(spark)
    before = sink.current(spark, path).folders
    new = spark.sql("SELECT * FROM VALUES (4, 'd', 0), (3, 'C', NULL) AS t(id, name, part)")
    for _ in range(2):  # a replay changes nothing
        sink.upsert_by_key(spark, path, new, ["id"], ["part"])
        assert _rows(sink.read(spark, path)) == [(1, "a", 0), (2, "b", 1), (3, "C", None), (4, "d", 0)]
    assert sink.current(spark, path).folders["part=1"] == before["part=1"]


@pytest.mark.parametrize("stopped_in", ["_write", "_publish"])
def test_stopped_change_leaves_the_old_table(spark, monkeypatch, stopped_in):
    path = _table(spark)
    old, reader = _rows(sink.read(spark, path)), sink.read(spark, path)
    change = spark.sql("SELECT 1 AS id, 'new' AS name, 0 AS part")

    def stop(*args):
        if stopped_in == "_write":
            args[1].write.partitionBy("part").parquet(f"{path}/write=half")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sink, stopped_in, stop)
        with pytest.raises(KeyboardInterrupt):
            sink.upsert_by_key(spark, path, change, ["id"], ["part"])
    assert _rows(sink.read(spark, path)) == old
    sink.upsert_by_key(spark, path, change, ["id"], ["part"])
    assert (1, "new", 0) in _rows(sink.read(spark, path))
    assert _rows(reader) == old  # whoever began to read before the change still can


def test_schema_grows_and_rejects_a_changed_type(spark):
    path = _table(spark)
    sink.replace_partitions(spark, path, spark.sql("SELECT 2 AS id, 1 AS part, 'x' AS extra"))
    assert sink.read(spark, path).columns == ["id", "name", "part", "extra"]
    assert _rows(sink.read(spark, path)) == [(1, "a", 0, None), (2, None, 1, "x"), (3, "c", None, None)]
    with pytest.raises(SchemaConflict):
        sink.replace_partitions(spark, path, spark.sql("SELECT '2' AS id, 1 AS part"))


def test_superseded_folders_are_those_no_version_needs(spark):
    path = _table(spark)
    assert sink.superseded(spark, path) == []
    old = sink.current(spark, path).folders["part=0"]
    sink.replace_partitions(spark, path, spark.sql("SELECT 9 AS id, 'z' AS name, 0 AS part"))
    assert sink.superseded(spark, path) == [f"{path}/{old}/part=0"]
    assert sink.superseded(spark, path, keep=2) == []


def test_empty_table_and_empty_change(spark):
    path = f"{new_work_dir(spark, 'table')}/items"
    nothing = spark.createDataFrame([], "id int, part int")
    sink.replace_table(spark, path, nothing, ["part"])
    sink.upsert_by_key(spark, path, nothing, ["id"], ["part"])
    assert sink.read(spark, path).count() == 0


def test_a_change_may_touch_thousands_of_partitions(spark):
    path = f"{new_work_dir(spark, 'table')}/items"
    rows = spark.range(3000).select("id", F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    sink.replace_table(spark, path, rows, ["day"])
    assert len(sink.neighbours(spark, path, rows.where("id <> 7")).inputFiles()) == 2999


def test_partitions_are_found_by_values_with_special_characters(spark):
    path = f"{new_work_dir(spark, 'table')}/items"
    rows = spark.createDataFrame([(1, "a/b=c %", 1), (2, "ü:*", None), (3, None, 1), (4, "plain", 2)], "id int, shop string, part int")
    sink.replace_table(spark, path, rows, ["shop", "part"])
    for row in rows.collect():
        assert [r.id for r in sink.neighbours(spark, path, rows.where(F.col("id") == row.id)).collect()] == [row.id]
