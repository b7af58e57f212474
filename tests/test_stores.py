"""Stores: versioned writes, views, listing, replication rules."""

from __future__ import annotations

from pathlib import Path

import pytest

from cdmflow.plans.schemas import columns_of, create_tables
from cdmflow.session import fresh_path
from cdmflow.sources import replication
from cdmflow.sources.stores import PathStore


def test_create_tables_makes_typed_empty_tables_once(spark):
    store = PathStore(fresh_path(spark, "created"))
    made = create_tables(spark, store, "cdm", "cdm")
    assert "person" in made and "drug_era" in made
    person = store.read(spark, "person", "cdm")
    assert person.count() == 0
    assert [f.name for f in person.schema.fields] == [c.name for c in columns_of("person")]
    assert create_tables(spark, store, "cdm", "cdm") == []


def test_overwrite_replaces_and_failed_write_is_invisible(spark):
    store = PathStore(fresh_path(spark, "versions"))
    store.write(spark.range(5), "t")
    store.write(spark.range(3).withColumnRenamed("id", "other"), "t")
    back = store.read(spark, "t")
    assert back.columns == ["other"] and back.count() == 3
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # A write that never commits (no success marker) must not be read.
        spark.range(100).write.parquet(f"{store.table_path('t')}/version-99999999T999999999999-broken")
    finally:
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert store.read(spark, "t").count() == 3


def test_views_are_not_base_tables(spark):
    store = PathStore(fresh_path(spark, "views"))
    store.write(spark.range(4), "numbers", "s")
    store.create_view(spark, "even", "SELECT * FROM numbers WHERE id % 2 = 0", ["numbers"], "s")
    assert store.list_tables(spark, "s") == ["numbers"]
    assert store.read(spark, "even", "s").count() == 2
    listed = replication.list_tables(spark, store, "s").collect()
    assert [(r.table_name, r.row_order) for r in listed] == [("numbers", 1)]
    assert replication.list_tables(spark, store, "missing").count() == 0


def test_copy_onto_itself_is_refused(spark):
    store = PathStore(fresh_path(spark, "self"))
    store.write(spark.range(2), "t")
    with pytest.raises(replication.SelfCopyRefused):
        replication.transfer_cdm(spark, store, store, ["t"])
    assert store.read(spark, "t").count() == 2


def test_copy_onto_itself_is_refused_however_the_path_is_written(spark):
    plain = fresh_path(spark, "self").removeprefix("file:")
    plain = "/" + plain.lstrip("/")
    PathStore(plain).write(spark.range(2), "t", "s")
    for store, schema in ((PathStore(f"file:{plain}"), "s"), (PathStore(f"{plain}/s"), None)):
        with pytest.raises(replication.SelfCopyRefused):
            replication.copy_tables(spark, PathStore(plain), store, ["t"], "s", schema)
    assert PathStore(plain).read(spark, "t", "s").count() == 2


def test_backup_keeps_target_only_tables_and_skips_views(spark):
    source, backup = PathStore(fresh_path(spark, "src")), PathStore(fresh_path(spark, "bak"))
    source.write(spark.range(3), "a", "webapi")
    source.write(spark.range(0), "empty", "webapi")
    source.create_view(spark, "v", "SELECT * FROM a", ["a"], "webapi")
    backup.write(spark.range(10), "a", "webapi")
    backup.write(spark.range(1), "extra", "webapi")
    report = {r.table_name: r.rows_copied for r in replication.backup_schemas(spark, source, backup).collect()}
    assert report == {"a": 3, "empty": 0}
    assert backup.read(spark, "a", "webapi").count() == 3
    assert backup.list_tables(spark, "webapi") == ["a", "empty", "extra"]


def test_copy_report_counts_missing_tables_as_skipped(spark):
    source, target = PathStore(fresh_path(spark, "s")), PathStore(fresh_path(spark, "t"))
    source.write(spark.range(7), "present")
    rows = {r.table_name: r for r in replication.copy_report(spark, source, target, ["present", "absent"]).collect()}
    assert rows["present"].source_rows == 7 and rows["present"].target_rows == 7 and rows["present"].matches
    assert rows["absent"].status == "skipped" and rows["absent"].source_rows is None and not rows["absent"].matches


def test_copy_report_notices_a_changed_value(spark):
    class Careless(PathStore):
        def write(self, df, *args, **kwargs):
            # Made-up fault: one value moves to the column beside it while rows and counts stay the same.
            moved = df.selectExpr("id", "if(id = 3, null, a) as a", "if(id = 3, a, b) as b")
            super().write(moved, *args, **kwargs)

    source = PathStore(fresh_path(spark, "s"))
    source.write(spark.range(7).selectExpr("id", "cast(id as string) as a", "cast(null as string) as b"), "t")
    for target, same in ((PathStore(fresh_path(spark, "t")), True), (Careless(fresh_path(spark, "t")), False)):
        row = replication.copy_report(spark, source, target, ["t"]).first()
        assert (row.source_rows, row.target_rows, row.matches) == (7, 7, same)


def test_catalog_store_tables_views_and_backup(spark):
    from cdmflow.sources.stores import CatalogStore
    working, backup = CatalogStore("work_"), CatalogStore("backup_")
    working.write(spark.range(3), "a", "webapi")
    working.write(spark.range(5), "a", "webapi")
    working.create_view(spark, "v", "SELECT id AS value FROM a WHERE id > 1", ["a"], "webapi")
    assert working.read(spark, "a", "webapi").count() == 5
    assert working.read(spark, "v", "webapi").count() == 3
    assert working.list_tables(spark, "webapi") == ["a"]
    report = replication.backup_schemas(spark, working, backup).collect()
    assert [(r.schema_name, r.table_name, r.rows_copied) for r in report] == [("webapi", "a", 5)]
    assert backup.read(spark, "a", "webapi").count() == 5


def test_append_keeps_old_rows_and_ignore_keeps_the_table(spark):
    store = PathStore(fresh_path(spark, "append"))
    store.write(spark.range(3), "t")
    store.write(spark.range(10, 12), "t", mode="append")
    assert sorted(r.id for r in store.read(spark, "t").collect()) == [0, 1, 2, 10, 11]
    store.write(spark.range(100), "t", mode="ignore")
    assert store.read(spark, "t").count() == 5
    with pytest.raises(FileExistsError):
        store.write(spark.range(1), "t", mode="error")
