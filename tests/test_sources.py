"""Tests for shares, declared schemas, file tree I/O and the shared working directory."""

import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boardwright import jobs
from boardwright.sources import file_tree
from boardwright.sources.schemas import SCHEMAS, SchemaMismatchError
from boardwright.sources.shares import Share, scan_table
from boardwright.sources.store import TableStore
from boardwright.sources.tables import read_table
from boardwright.sources.workspace import (
    materialize,
    get_shared_folder,
    temporary_results,
)
from tests.compare import assert_same_rows, rows_of


def test_table_names_resolve_to_first_share_with_matching_alias(spark, make_source):
    first, second = (
        make_source(categories=[(1, name)]) for name in ("first", "second")
    )
    shares = [Share("share:1", "Shop", first), Share("share:2", "shop", second)]
    for name in ("shop.main.categories", '"SHOP"."main"."Categories"'):
        assert rows_of(scan_table(spark, shares, name)) == [(1, "first")]
    with pytest.raises(LookupError, match="other"):
        scan_table(spark, shares, "other.main.categories")
    with pytest.raises(ValueError, match="alias.schema.table"):
        scan_table(spark, shares, "shop.main.../categories")


def test_non_default_schemas_resolve_to_subdirectories(spark, output):
    spark.range(3).write.parquet(f"{output}/archive/numbers.parquet")
    assert (
        scan_table(spark, [Share("u", "a", output)], "a.archive.numbers").count() == 3
    )


def test_dataframe_and_catalog_sources_are_cast_to_declared_schema(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS extra, 'Tools' AS category_name, 12.5D AS category_id"
    )
    raw_df.createOrReplaceGlobalTempView("categories")
    for source in ({"categories": raw_df}, "catalog:global_temp"):
        categories_df = read_table(spark, source, "categories")
        assert (
            categories_df.schema.simpleString() == SCHEMAS["categories"].simpleString()
        )
        assert rows_of(categories_df) == [(13, "Tools")]


def test_quality_audit_raises_on_schema_mismatch(spark, awkward):
    tables = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    tables["products"] = tables["products"].selectExpr(
        "product_id", "'1' AS category_id"
    )
    with pytest.raises(
        SchemaMismatchError, match="category_id is string.*product_name is missing"
    ):
        jobs.sales_quality_audit(spark, tables)


def test_file_tree_round_trip_preserves_exact_content(spark, tmp_path):
    files = [
        ("top.txt", "a\r\nb\n"),
        ("_x/.hidden", ""),
        ("a b/%20/[1]*.gz", "größe \U0001f600"),
        ("a:b/long", "line\n" * 100_000),
    ]
    root = tmp_path / "my tree"
    for _ in range(2):
        file_tree.write_files(
            spark.createDataFrame(files, "path string, content string"), str(root)
        )
    assert_same_rows(file_tree.read_text_files(spark, str(root)), files)
    assert (root / "a b/%20/[1]*.gz").read_text(encoding="utf-8") == "größe \U0001f600"


def test_concurrent_remote_io_preserves_path_to_content_mapping(
    spark, tmp_path, monkeypatch
):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(file_tree, "open_folder", lambda uri: (remote_fs, "bucket"))
    files_df = spark.range(3_000).selectExpr(
        "id % 5 || '/' || id AS path", "hex(id) AS content"
    )
    file_tree.write_files(files_df, str(tmp_path))
    assert (tmp_path / "bucket/0/255").read_text() == "FF"
    assert_same_rows(file_tree.read_text_files(spark, str(tmp_path)), rows_of(files_df))


def test_read_files_maps_each_path_column_to_its_content(spark, tmp_path):
    ids_df = spark.range(1_000, numPartitions=1)
    file_tree.write_files(
        ids_df.selectExpr("string(id) path", "hex(id) content"), str(tmp_path)
    )
    paths_df = ids_df.selectExpr(
        "string(id) a", "hex(id)", "string(999 - id) b", "hex(999 - id)"
    )
    result_df = file_tree.read_files(
        paths_df, str(tmp_path), {"a": "in_a", "b": "in_b"}
    )
    assert_same_rows(result_df, rows_of(paths_df))


def test_small_folders_are_created_once_and_large_folders_span_tasks(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "folders.log"

    class LoggingFileSystem:
        def __getattr__(self, name):
            return getattr(LocalFileSystem(), name)

        def create_dir(self, folder):
            with log_path.open("a") as log_file:
                log_file.write(f"{Path(folder).name}\n")
            LocalFileSystem().create_dir(folder)

    monkeypatch.setattr(
        file_tree, "open_folder", lambda uri: (LoggingFileSystem(), str(tmp_path))
    )
    paths = [
        f"reports/{n}/{f}"
        for n in range(50)
        for f in (f"{n}.tsx", "report_metadata.json")
    ]
    paths += [f"reports/crowded/{n}.md" for n in range(200)]
    df = spark.createDataFrame(
        [(path, path) for path in paths], "path string, content string"
    )
    file_tree.write_files(df, str(tmp_path))
    mkdir_counts = Counter(log_path.read_text().split())
    assert mkdir_counts.pop("crowded") > 4 and mkdir_counts == {
        str(n): 1 for n in range(50)
    }
    assert all((tmp_path / path).read_text() == path for path in paths)


def test_read_text_files_filters_by_subdirectory_and_predicate(spark, tmp_path):
    for path in ("in/a.txt", "in/deep/b.txt", "in/c.md", "out/d.txt"):
        (tmp_path / path).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / path).write_text("x")
    files_df = file_tree.read_text_files(
        spark, str(tmp_path), "in", F.col("path").endswith(".txt")
    )
    assert_same_rows(files_df, [("in/a.txt", "x"), ("in/deep/b.txt", "x")])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.sql("SELECT '../escaped' AS path, 'x' AS content")
    with pytest.raises(PySparkException, match="not a plain relative path"):
        file_tree.write_files(traversal_df, str(tmp_path / "tree"))
    assert not (tmp_path / "escaped").exists()


def test_task_code_deserializes_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(file_tree.write_files)
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    folder = get_shared_folder(spark).removeprefix("file:")
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(folder) for file in files
    )


def test_temporary_results_cleans_up_only_its_own_files_on_failure(spark):
    before_df = materialize(spark.range(1))
    with pytest.raises(InterruptedError), temporary_results():
        tmp_df = materialize(spark.range(2))
        stored_df = TableStore(spark).save("numbers", tmp_df)
        raise InterruptedError
    after_df = materialize(spark.range(3))
    assert not any(
        Path(file.removeprefix("file:")).parent.exists() for file in tmp_df.inputFiles()
    )
    assert [df.count() for df in (before_df, stored_df, after_df)] == [1, 2, 3]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert get_shared_folder(spark_stub) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
