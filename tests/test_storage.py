import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_rows, make_df
from tillroll.storage import catalog, documents, files, scratch
from tillroll.storage.warehouse import Warehouse


def make_failing_df(spark):
    failing_col = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    return spark.range(100, numPartitions=4).select(failing_col.alias("id"))


def test_replace_updates_data_and_schema_for_sql_readers(spark, warehouse):
    assert warehouse.replace("sales.things", spark.range(3)) == 3
    assert_rows(spark.table("sales.things"), [(0,), (1,), (2,)])
    warehouse.replace("sales.things", spark.range(1))
    assert_rows(spark.table("sales.things"), [(0,)])
    warehouse.replace(
        "sales.things", warehouse.read("sales.things").withColumn("note", lit("x"))
    )
    assert_rows(spark.sql("SELECT id, note FROM sales.things"), [(0, "x")])
    assert len(warehouse.superseded_locations("sales.things")) == 2


def test_failed_write_exposes_no_partial_data(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.replace("sales.things", make_failing_df(spark))
    assert not warehouse.exists("sales.things")

    warehouse.replace("sales.things", spark.range(1))
    warehouse.replace_partition("sales.parts", spark.range(1), "part", 1)
    with pytest.raises(PySparkException):
        warehouse.replace("sales.things", make_failing_df(spark))
    with pytest.raises(PySparkException):
        warehouse.append("sales.things", make_failing_df(spark))
    with pytest.raises(PySparkException):
        warehouse.replace_partition("sales.parts", make_failing_df(spark), "part", 1)
    assert_rows(warehouse.read("sales.things"), [(0,)])
    assert_rows(warehouse.read("sales.parts"), [(0, 1)])


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    materialized_df, count = scratch.materialize_with_count(df)
    assert count == warehouse.replace("sales.things", df) == 1000
    assert warehouse.replace_partition("sales.parts", df, "part", 1) == 1000
    for stored_df in (
        materialized_df,
        warehouse.read("sales.things"),
        warehouse.read("sales.parts"),
    ):
        assert_rows(stored_df.select("id"), [(n,) for n in range(1000)])


def test_existing_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    warehouse.replace("sales.things", spark.range(1))
    snapshot_df = warehouse.read("sales.things")
    warehouse.replace("sales.things", spark.range(5))
    assert_rows(snapshot_df, [(0,)])


def test_run_expires_only_its_own_old_snapshots(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillroll.storage.warehouse.KEPT_CONTENTS", 2)
    warehouse.replace("sales.things", spark.range(1))
    snapshot_df = warehouse.read("sales.things")
    later_warehouse = Warehouse(spark, warehouse.root)
    for num_rows in range(2, 6):
        later_warehouse.replace("sales.things", spark.range(num_rows))
    assert len(warehouse.superseded_locations("sales.things")) == 2
    assert (snapshot_df.count(), warehouse.read("sales.things").count()) == (1, 5)


def test_attach_restores_catalog_tables_from_storage(spark, warehouse):
    warehouse.replace_partition(
        "analytics.things", spark.range(1), "day", date(2024, 1, 1)
    )
    spark.sql("DROP TABLE analytics.things")
    Warehouse(spark, warehouse.root).attach()
    assert_rows(spark.table("analytics.things"), [(0, date(2024, 1, 1))])


def test_replace_partition_overwrites_only_target_even_with_empty_input(
    spark, warehouse
):
    for partition, num_rows in [(1, 2), (2, 2), (3, 1), (1, 1), (2, 0)]:
        assert (
            warehouse.replace_partition(
                "sales.parts", spark.range(num_rows), "part", partition
            )
            == num_rows
        )
    assert_rows(warehouse.read("sales.parts"), [(0, 1), (0, 3)])
    assert_rows(spark.table("sales.parts"), [(0, 1), (0, 3)])
    assert_rows(warehouse.read_partition("sales.parts", 1), [(0,)])
    assert_rows(warehouse.read_partition("sales.parts", 2), [])


def test_replace_split_creates_empty_target_tables(spark, warehouse):
    columns_by_table = {"sales.kept": ["id"], "sales.dropped": ["id", "why"]}
    df = spark.range(2).withColumn("why", lit("x"))
    counts = warehouse.replace_split(df, lit("sales.kept"), columns_by_table)
    assert counts == {"sales.kept": 2, "sales.dropped": 0}
    assert_rows(spark.table("sales.kept"), [(0,), (1,)])
    assert_rows(warehouse.read("sales.dropped"), [])


def test_append_adds_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append("sales.things", spark.range(1))
    warehouse.append(
        "sales.things", make_df(spark, "note string, id bigint", [("x", 1)])
    )
    assert_rows(spark.table("sales.things"), [(0, None), (1, "x")])
    with pytest.raises(ValueError, match="type"):
        warehouse.append("sales.things", make_df(spark, "id double", [(0.5,)]))


def test_linked_files_are_read_only(spark, warehouse, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "source"))
    warehouse.link("sales.things", str(tmp_path / "source"), "id bigint")
    with pytest.raises(ValueError, match="linked"):
        warehouse.append("sales.things", spark.range(1))
    warehouse.replace("sales.things", spark.range(2))
    assert warehouse.superseded_locations("sales.things") == []


def test_upsert_matches_null_keys_and_keeps_newer_rows(spark, warehouse):
    def upsert(*rows):
        updates_df = make_df(spark, "key string, version int, value int", rows)
        options = {"newest_by": ["version"], "drop_where": col("value") < 0}
        warehouse.upsert("sales.things", updates_df, ["key"], **options)

    upsert((None, 1, 1), ("newer", 5, 1), ("gone", 1, 1), ("untouched", 1, None))
    upsert((None, 1, 2), ("newer", 4, 2), ("gone", 2, -1), ("added", 1, 2))
    expected = [(None, 1, 2), ("newer", 5, 1), ("untouched", 1, None), ("added", 1, 2)]
    assert_rows(warehouse.read("sales.things"), expected)


@pytest.mark.parametrize(
    "name", ["things", "sales.a.b", "sales.../x", "sales.a b", "sales."]
)
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_environments_are_isolated(spark, tmp_path):
    production = Warehouse(spark, str(tmp_path), "production")
    production.replace("sales.things", spark.range(1))
    production.sibling("development").replace("sales.things", spark.range(2))
    assert (
        production.read("sales.things").count()
        == spark.table("sales.things").count()
        == 1
    )
    assert spark.table("development_sales.things").count() == 2


def test_temporary_warehouse_replaces_only_temporary_catalog_entries(spark, warehouse):
    for num_rows in (1, 2):
        Warehouse.temporary(spark).replace("sales.contested", spark.range(num_rows))
        assert spark.table("sales.contested").count() == num_rows
    warehouse.replace("sales.contested", spark.range(3))
    Warehouse.temporary(spark).replace("sales.contested", spark.range(4))
    assert spark.table("sales.contested").count() == 3


def test_shared_metastore_entries_are_not_overwritten(spark, tmp_path, monkeypatch):
    Warehouse(spark, str(tmp_path), "production").replace(
        "sales.things", spark.range(1)
    )
    monkeypatch.setattr(catalog, "is_shared", lambda _: True)
    development = Warehouse(spark, str(tmp_path), "development")
    development.replace("sales.things", spark.range(2))
    Warehouse.temporary(spark).replace("sales.things", spark.range(3))
    assert spark.table("sales.things").count() == 1
    with pytest.raises(ValueError, match="catalog name"):
        development.attach()


def test_publish_overwrites_document_with_same_viz_id(spark, warehouse):
    single_row_df = spark.range(100, numPartitions=4).filter("id = 99")
    for version in (1, 2):
        document_df = single_row_df.select(lit(f'{{"n": {version}}}'))
        path = Path(
            documents.publish(warehouse, "../a b", document_df).removeprefix("file:")
        )
    assert json.loads(path.read_text()) == {"n": 2}
    assert [file.name for file in path.parent.glob("*.json")] == [path.name]
    assert path.parent.parts[-2:] == ("published", warehouse.context.repo_id)
    assert not list(path.parent.parent.glob("_drafts/*"))
    assert_rows(documents.read_document(warehouse, "../a b"), [('{"n": 2}\n',)])


def test_write_text_overwrites_on_other_hadoop_file_systems(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri())
    for text in ("first", "s\u00e9cond"):
        files.write_text(spark, "viewfs://mounted/data/note.txt", text)
    assert files.read_text(spark, "viewfs://mounted/data/note.txt") == "s\u00e9cond"


def test_scratch_space_is_under_checkpoint_dir(spark, tmp_path):
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_folder(spark).startswith(
        files.qualified(spark, checkpoint_dir) + "/"
    )


def test_materialize_bucketed_keeps_all_rows_and_leaves_no_catalog_table(spark):
    rows = [(None,), (1,), *((n,) for n in range(99))]
    tables_before = spark.catalog.listTables("default")
    bucketed_df = scratch.materialize_bucketed(
        make_df(spark, "id bigint", rows).repartition(5), "id", 3
    )
    assert_rows(bucketed_df, rows)
    assert len(bucketed_df.inputFiles()) == 3
    assert spark.catalog.listTables("default") == tables_before


def test_release_deletes_scratch_files(spark):
    retained_df, released_df = (
        scratch.materialize(spark.range(9, numPartitions=3)) for _ in range(2)
    )
    paths = released_df.inputFiles()
    assert scratch.union_materialized([retained_df, released_df]).count() == 18
    scratch.release(released_df)
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert retained_df.count() == 9
