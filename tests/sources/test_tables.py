"""Tests for path-based, catalog and connector tables."""

import uuid

import pytest

from pedalflow.sources.tables import CatalogTable, ConnectorTable, Table
from tests.comparison import row_multiset

SCHEMA = "name string, amount int"


@pytest.fixture(params=["parquet", "orc", "catalog"])
def table(request, spark, folder):
    if request.param == "catalog":
        return CatalogTable(spark, f"table_{uuid.uuid4().hex}")
    return Table(spark, folder.path, request.param)


def test_retried_load_overwrites_only_its_own_rows(rows, table):
    table.append_load(rows(SCHEMA, ("kept", 1)), "first")
    table.append_load(rows(SCHEMA, ("attempt", 1)), "second")
    stored_df = table.append_load(rows(SCHEMA, ("retry", 2)), "second")
    assert (
        row_multiset(stored_df)
        == row_multiset(table.read_load("second"))
        == {("retry", 2): 1}
    )
    assert row_multiset(table.read()) == {("kept", 1): 1, ("retry", 2): 1}


def test_replace_removes_previous_loads(rows, table):
    table.append_load(rows(SCHEMA, ("old", 1)), "first")
    table.replace(rows(SCHEMA, ("new", 2)))
    assert row_multiset(table.read()) == {("new", 2): 1}


def test_connector_table_keeps_first_write_for_each_load_id(spark, rows, folder):
    table = ConnectorTable(spark, "orc", {"path": folder.path})
    table.append_load(rows(SCHEMA, ("kept", 1)), "first")
    table.append_load(rows(SCHEMA, ("attempt", 1)), "second")
    assert row_multiset(table.append_load(rows(SCHEMA, ("retry", 2)), "second")) == {
        ("attempt", 1): 1
    }
    assert row_multiset(table.read()) == {("kept", 1): 1, ("attempt", 1): 1}
    table.replace(rows(SCHEMA, ("new", 2)))
    assert row_multiset(table.read()) == {("new", 2): 1}


def test_missing_table_reads_as_empty_when_schema_is_given(folder):
    assert not folder.exists()
    assert folder.read(SCHEMA).collect() == []


def test_append_and_append_load_cannot_be_mixed(rows, folder):
    df = rows(SCHEMA, ("a", 1))
    folder.child("loads").append_load(df, "first")
    folder.child("loose").append(df)
    with pytest.raises(ValueError, match="grows by loads"):
        folder.child("loads").append(df)
    with pytest.raises(ValueError, match="outside any load"):
        folder.child("loose").append_load(df, "first")


def test_append_load_rejects_path_traversal_in_load_id(rows, table):
    with pytest.raises(ValueError, match="load id"):
        table.append_load(rows(SCHEMA), "../other")


@pytest.mark.parametrize("mistyped", [".", "stations.csv"])
def test_replace_rejects_non_table_paths(spark, rows, files, mistyped):
    with pytest.raises(ValueError, match="not a table"):
        Table(spark, str(files.folder / mistyped)).replace(rows(SCHEMA, ("a", 1)))
    assert (files.folder / "stations.csv").exists()


def test_append_load_succeeds_after_replace_loads(rows, table):
    table.replace(rows("name string", ["loose"]))
    table.replace_loads(rows(SCHEMA, ("rebuilt", 1)), "rebuild")
    table.append_load(rows(SCHEMA, ("later", 2)), "next")
    assert row_multiset(table.read()) == {("rebuilt", 1): 1, ("later", 2): 1}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_read_loads_merges_schemas_across_loads(spark, rows, folder, file_format):
    table = Table(spark, folder.path, file_format)
    table.append_load(rows(SCHEMA, ("early", 1)), "007")
    table.append_load(rows(f"{SCHEMA}, snow string", ("late", 2, "deep")), "008")
    assert row_multiset(table.read_loads()) == {
        ("early", 1, None, "007"): 1,
        ("late", 2, "deep", "008"): 1,
    }
