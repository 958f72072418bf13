import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, input_file_name, lit

from aeromart.concurrency import run_concurrently
from aeromart.session import session_settings
from aeromart.sources import filesystem
from aeromart.sources.readers import DatabaseTable, read_table
from aeromart.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_path,
    shared_folder,
    temporary_scratch,
)
from aeromart.sources.warehouse import SINGLE_PARTITION, Layout, TableSpec, Warehouse
from aeromart.sources.writers import write_overwrite
from tests.support import (
    collect_multiset,
    list_data_files,
    make_df,
    find_untouched_partitions,
    values,
)

COLUMNS = {"id": "int", "day": "int"}
PARTITIONED_SPEC = TableSpec(
    "by_tens", COLUMNS, Layout({"tens": "day div 10"}, sort_by=("day",))
)
SINGLE_PARTITION_SPEC = TableSpec("whole", COLUMNS, SINGLE_PARTITION)
DEFAULT_LAYOUT_SPEC = TableSpec("plain", COLUMNS)


@pytest.fixture
def rows(spark):
    return make_df(spark, "id int, day int", [(1, 11), (2, 12), (3, 25), (4, None)])


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, SINGLE_PARTITION_SPEC, DEFAULT_LAYOUT_SPEC]
)
def test_table_lifecycle(warehouse, rows, spec):
    table = warehouse.table(spec)
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (rows.dtypes, 0)
    table.create()
    assert table.exists()
    assert (table.append(rows), table.append(rows.limit(1))) == (4, 1)
    table.create()
    assert table.read().count() == 5
    assert table.overwrite(rows) == 4
    assert collect_multiset(table.read()) == collect_multiset(rows)
    table.truncate()
    assert table.read().count() == 0


def test_replace_partitions_preserves_other_partitions(spark, warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    table.overwrite(rows)
    assert table.partitions() == table.partitions_of(rows) == {1, 2, None}
    files_before = list_data_files(table)
    table.replace_partitions(
        make_df(spark, "id int, day int", [(5, 19), (6, 30)]), [1, None, 7]
    )
    assert values(table.read(), "id") == [3, 5, 6]
    assert values(table.read([1, None, 9]), "id") == [5]
    assert find_untouched_partitions(files_before, list_data_files(table)) == {"tens=2"}


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, SINGLE_PARTITION_SPEC])
def test_table_can_be_rewritten_from_itself(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.rewrite(rows)
    table.rewrite(table.read().filter("id < 3").withColumn("id", col("id") * 10))
    assert values(table.read(), "id") == [10, 20]
    table.rewrite(table.read().filter("false"))
    assert table.read().count() == 0


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, SINGLE_PARTITION_SPEC])
def test_failed_rewrite_leaves_table_unchanged(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.rewrite(rows)
    failing_df = table.read().filter(
        assert_true(col("id") != 3, "simulated failure").isNull()
    )
    with pytest.raises(Exception, match="simulated failure"):
        table.rewrite(failing_df)
    assert collect_multiset(table.read()) == collect_multiset(rows)


@pytest.mark.parametrize(
    ("tasks", "row_id"), [(1, "id"), (16, "7")], ids=["one source", "copies"]
)
def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, tasks, row_id):
    columns = [f"{row_id} AS id", "IF(id % 2 = 0, 11, id % 100) AS day"]
    table = warehouse.table(PARTITIONED_SPEC)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.overwrite(spark.range(8000, numPartitions=tasks).selectExpr(*columns))
    rows_per_file = values(table.read().groupBy(input_file_name()).count(), "count")
    assert sum(rows_per_file) == 8000
    assert max(rows_per_file) < 2000


def test_append_does_not_commit_pending_files_from_killed_job(warehouse, rows):
    table = warehouse.table(DEFAULT_LAYOUT_SPEC)
    table.append(rows)
    pending_dir = Path(table.path, "_temporary", "0", "task_202401010000_0001_m_000000")
    pending_dir.mkdir(parents=True)
    for i, name in enumerate(list_data_files(table)):
        shutil.copy(Path(table.path, name), pending_dir / f"part-{i}-killed.parquet")
    table.append(rows.limit(1))
    assert table.read().count() == 5


def test_overwrite_replaces_schema_and_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, rows
):
    target = str(tmp_path / "table")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_overwrite(rows, target, ["day"])
        write_overwrite(
            make_df(spark, "name string, day int", [("x", 11)]), target, ["day"]
        )
    assert [row.asDict() for row in spark.read.parquet(target).collect()] == [
        {"name": "x", "day": 11}
    ]


def test_added_column_reads_null_in_older_files(warehouse, rows):
    warehouse.table(DEFAULT_LAYOUT_SPEC).append(rows.limit(1))
    evolved_table = warehouse.table(
        TableSpec(DEFAULT_LAYOUT_SPEC.name, {**COLUMNS, "note": "string"})
    )
    evolved_table.append(rows.limit(1).withColumn("note", lit("new")))
    assert values(evolved_table.read(), "note") == [None, "new"]


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        Warehouse(spark, f"{tmp_path}/copy [2]")


def test_read_table_by_path_and_by_name(spark, tmp_path, rows):
    write_overwrite(rows, str(tmp_path / "source"))
    rows.createOrReplaceTempView("named_source")
    for source in (str(tmp_path / "source"), "named_source"):
        assert collect_multiset(read_table(spark, source, ["day"])) == collect_multiset(
            rows, "day"
        )


def test_database_table_partitions_jdbc_read_and_omits_password_from_repr():
    # The JDBC URL and password are dummy values.
    source = DatabaseTable(
        "jdbc:example://db", "flights", "id", 1, 900, 30, {"password": "secret"}
    )
    options = source.reader_options()
    assert (options["partitionColumn"], options["numPartitions"]) == ("id", "30")
    assert options["password"] not in repr(source)


def test_scratch_results_are_written_to_shared_folder(spark, rows):
    materialized_df, total = materialize_and_measure(rows, "test", F.sum("id"))
    assert (collect_multiset(materialized_df), total) == (collect_multiset(rows), 10)
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    assert scratch_path(spark, "test") != scratch_path(spark, "test")


def test_temporary_scratch_removes_only_its_own_files_even_on_failure(spark, rows):
    def write_scratch_file():
        return materialize(rows, "test").inputFiles()[0]

    existing_file = write_scratch_file()
    with temporary_scratch(spark):
        outer_file = write_scratch_file()
        with pytest.raises(RuntimeError, match="simulated failure"), temporary_scratch(
            spark
        ):
            inner_files = run_concurrently(
                spark, write_scratch_file, write_scratch_file
            )
            raise RuntimeError("simulated failure")
        assert [
            filesystem.exists(spark, path) for path in (outer_file, *inner_files)
        ] == [True, False, False]
    assert [filesystem.exists(spark, path) for path in (existing_file, outer_file)] == [
        True,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
