from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from wardlens.functions.columns import get_column_label, with_labels
from wardlens.session import apply_defaults
from wardlens.sources.extracts import Extracts
from wardlens.sources.files import Location
from wardlens.sources.schemas import DEMOGRAPHICS, SCHEMAS
from wardlens.sources.scratch import (
    CHECKPOINT_SETTING,
    WAREHOUSE_SETTING,
    materialize,
    materialize_and_clean_up,
    scratch_scope,
    resolve_shared_folder,
)
from wardlens.sources.store import TableStore
from wardlens.sources.validation import SchemaError, conform_to_schema


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_failed_save_preserves_previous_version(spark, store):
    store.save("t", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).select(
        F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(Exception, match="stop"):
        store.save("t", failing_df.toDF("id"))
    assert collect_sorted_rows(store.read("t")) == [(0,), (1,)]
    assert collect_sorted_rows(store.save("t", store.read("t").where("id = 1"))) == [
        (1,)
    ]


def test_uncommitted_files_are_ignored(spark, store, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "t" / "v1-unfinished"))
    assert store.stamp("t") is None
    with pytest.raises(FileNotFoundError):
        store.read("t")


@pytest.mark.parametrize("rows", [[], [("Day Case", 1), (None, 2)]])
def test_partitioned_tables_preserve_schema(spark, store, rows):
    df = with_labels(frame(spark, "kind string, n int", rows), {"n": "Count"})
    store.save("t", df, partition_by=["kind"])
    assert (store.read("t").dtypes, collect_sorted_rows(store.read("t"))) == (
        df.dtypes,
        rows,
    )
    assert get_column_label(store.read("t"), "n") == "Count"


def test_release_superseded_only_deletes_folders_from_current_run(
    spark, store, tmp_path
):
    TableStore(spark, str(tmp_path)).save("t", spark.range(1))
    store.save("t", spark.range(2))
    store.save("t", spark.range(3))
    store.release_superseded("t")
    assert [Path(path).name[:2] for path in store.superseded("t")] == ["v1"]
    assert (store.read("t", 1).count(), store.read("t").count()) == (1, 3)


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, str(tmp_path)) / "1.json"
    commit_file.publish_text("first")
    with pytest.raises(FileExistsError):
        commit_file.publish_text("second")
    assert commit_file.read_text() == "first"


def test_scratch_scope_uses_shared_folder_and_only_cleans_up_own_tables(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(resolve_shared_folder(spark).path in file for file in files)
    assert not any(Location(spark, file).exists() for file in files)
    assert unscoped_df.count() == 2


def test_materialize_and_clean_up_deletes_intermediate_files(spark):
    files = []

    def double_ids():
        intermediate_df = materialize(spark.range(3))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.select((intermediate_df.id * 2).alias("id"))

    assert collect_sorted_rows(materialize_and_clean_up(spark, double_ids)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert files and not any(Location(spark, file).exists() for file in files)


def make_mock_session(spark, master: str) -> SimpleNamespace:
    context = SimpleNamespace(getCheckpointDir=str, master=master)
    conf = {WAREHOUSE_SETTING: "warehouse"}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_warehouse_is_rejected_as_scratch_space_on_cluster(spark, master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        resolve_shared_folder(make_mock_session(spark, master))
    assert (
        resolve_shared_folder(make_mock_session(spark, master), "output").path
        == "output"
    )


def test_shared_folder_precedence_is_checkpoint_then_output_then_warehouse(spark):
    session = make_mock_session(spark, "local[8]")
    assert resolve_shared_folder(session).path == "warehouse"
    assert resolve_shared_folder(session, "output").path == "output"
    session.conf[CHECKPOINT_SETTING] = "checkpoints"
    assert resolve_shared_folder(session, "output").path == "checkpoints"


def test_defaults_do_not_override_explicit_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configured_session = spark.newSession()
    configured_session.conf.set(key, "false")
    assert apply_defaults(configured_session).conf.get(key) == "false"
    assert apply_defaults(spark.newSession()).conf.get(key) == "true"


def test_conform_to_schema_upcasts_and_reorders_but_rejects_incompatible_input(spark):
    schema = SCHEMAS[DEMOGRAPHICS]
    compatible_df = frame(
        spark, "date_of_birth date, extra int, sex string, project_id int", []
    )
    assert conform_to_schema(compatible_df, schema, "t").schema == schema
    with pytest.raises(
        SchemaError, match="t: sex is missing; date_of_birth is string, not date"
    ):
        conform_to_schema(
            frame(spark, "project_id long, date_of_birth string", []), schema, "t"
        )


def test_only_holiday_table_is_optional(spark, sample_dir, tmp_path):
    empty_extracts = Extracts(spark, str(tmp_path))
    assert collect_sorted_rows(empty_extracts.holidays) == collect_sorted_rows(
        Extracts(spark, sample_dir).holidays.distinct()
    )
    with pytest.raises(FileNotFoundError, match=DEMOGRAPHICS):
        empty_extracts.table(DEMOGRAPHICS)
