"""Row-store statements expressed as joins: UPDATE ... FROM, DELETE by key, delete-then-insert."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from ledgerlake.operators.relational import delete_matching, update_from, upsert_by_key
from ledgerlake.sources import append_rows, conform_schema, new_work_dir


def test_update_from_overwrites_matched_rows_even_with_null(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "id int, name string, phone string")
    source = spark.createDataFrame([(1, None), (2, "555")], "id int, new_phone string")
    got = {r.id: r.phone for r in update_from(target, source, ["id"], {"phone": "new_phone"}).collect()}
    assert got == {1: None, 2: "555", 3: "z"}


def test_delete_and_upsert_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    changes = spark.createDataFrame([(2, "B"), (4, "D")], "id int, v string")
    assert sorted(r.id for r in delete_matching(target, changes, ["id"]).collect()) == [1, 3]
    assert sorted(tuple(r) for r in upsert_by_key(target, changes, ["id"]).collect()) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]


def test_conform_binds_by_name_and_append_adds_rows(spark):
    declared = StructType.fromDDL("id long, amount decimal(18,2)")
    rows = spark.createDataFrame([("1.005", 7, "x")], "amount string, id int, other string")
    table = f"{new_work_dir(spark, 'append')}/amounts"
    for _ in range(2):
        append_rows(conform_schema(rows, declared), table)
    stored = spark.read.parquet(table)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in declared]
    assert [(r.id, str(r.amount)) for r in stored.collect()] == [(7, "1.01")] * 2
    with pytest.raises(ValueError, match="amount"):
        conform_schema(rows.drop("amount"), declared)
