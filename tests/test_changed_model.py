"""Loads into tables whose model has changed since."""

from dataclasses import replace

import pytest

from vaultweave.model import Field, Model, Table
from vaultweave.operators.staging import stage
from vaultweave.plans.common import new_vault, stamp
from vaultweave.plans.load import load_batch
from vaultweave.sinks.vault import ModelChanged, VaultTableMissing

MODEL = Model(
    record_source="made.up",
    fields=(Field("name", "STRING", ("shop_hub",)), Field("size", "INTEGER", ("shop_sat",)), Field("town", "STRING", ("shop_sat",))),
    tables=(Table("shop_hub", "hub", "hk_shop", hkey=("name",)), Table("shop_sat", "sat", "hk_shop", parent="shop_hub")),
)


def test_changed_columns_write_nothing(spark):
    vault = new_vault(spark, "changed_model")
    load = lambda model, rows, schema: load_batch(vault, model, stage(spark.createDataFrame(rows, schema), model, stamp("made.up")))
    load(MODEL, [("a", 1, "x")], "name string, size bigint, town string")
    added = replace(MODEL, fields=(*MODEL.fields, Field("phone", "STRING", ("shop_sat",))))
    fewer = replace(MODEL, fields=MODEL.fields[:2])
    for model, row, schema in [(added, ("b", 2, "y", "1"), "name string, size bigint, town string, phone string"), (fewer, ("b", 2), "name string, size bigint"),
                               (MODEL, ("b", "2", "y"), "name string, size string, town string")]:
        with pytest.raises(ModelChanged):
            load(model, [row], schema)
    assert vault.read("shop_hub").count() == vault.read("shop_sat").count() == 1
    load(MODEL, [("b", 2, "y")], "name string, size bigint, town string")
    assert vault.read("shop_hub").count() == 2


def test_append_to_a_missing_table_fails(spark):
    vault = new_vault(spark, "missing_table")
    with pytest.raises(VaultTableMissing):
        vault.append("shop_hub", spark.range(1))
    assert not vault.exists("shop_hub")


def test_rebuilt_tables_change_over_when_complete(spark):
    vault = new_vault(spark, "rebuilt")
    one = lambda target, n: (target.create("a", spark.range(1).schema, partition=None), target.append("a", spark.range(n)))
    one(vault, 1)
    vault.create("b", spark.range(1).schema, partition=None)
    with pytest.raises(KeyError), vault.rebuilt(["a"]) as new:
        one(new, 2)
        raise KeyError("stopped")
    assert vault.read("a").count() == 1 and len(vault.tables()) == 3
    for n in (3, 4):
        with vault.rebuilt(["a"]) as new:
            assert not new.exists("a") and new.exists("b")
            one(new, n)
            assert vault.read("a").count() == (1 if n == 3 else 3)
        assert vault.read("a").count() == n and len(vault.tables()) == 2
