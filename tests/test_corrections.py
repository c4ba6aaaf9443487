"""Deliveries taken back out of a vault, and rejects loaded under wider rules."""
from vaultweave.operators.sequence import numbered
from vaultweave.plans.common import new_vault
from vaultweave.plans.load import quarantine


def test_rejects_of_a_load_replace_its_own_only(spark):
    vault = new_vault(spark, "quarantine")
    some = lambda rows: spark.createDataFrame(rows, "file_id bigint, raw string")
    quarantine(vault, "rejects", some([(1, "a"), (2, "b"), (2, "b")]), "file_id")
    quarantine(vault, "rejects", some([(2, "c"), (3, "d")]), "file_id")
    assert sorted((r["file_id"], r["raw"]) for r in vault.read("rejects").collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_numbers_run_on_over_days(spark):
    rows = spark.sql("SELECT id, timestamp_seconds(id DIV 3 * 40000) AS at FROM range(50)")
    assert all(r["n"] == r["id"] + 1 for r in numbered(rows, ["at", "id"], "n").collect())
