"""Loads carry the long texts of a satellite through one shuffle, and give the rows that plain Python gives."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from vaultweave.functions.audit import LoadStamp
from vaultweave.model import Field, Model, Table
from vaultweave.operators.cleanup import changed_sets
from vaultweave.operators.dedup import dedup_rows, dedup_wide_rows, rows_of_sets
from vaultweave.operators.delta import judged_in_order
from vaultweave.operators.staging import distinct_key_rows, stage, target_rows
from vaultweave.plans.common import new_vault, stamp
from vaultweave.plans.load import inserted_rows, load_batch
from vaultweave.sinks.vault import create_model_tables

MODEL = Model("made.up", (Field("shop", targets=("shop_hub",)), Field("note", targets=("shop_sat",))),
              (Table("shop_hub", "hub", "hk_shop", hkey=("shop",)), Table("shop_sat", "sat", "hk_shop", parent="shop_hub")))


def shuffles_of(df, column):
    """How many exchanges of the plan carry a column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return sum(f"{column}#" in part.split("Arguments")[0] for part in plan.split("\n\n") if part.lstrip().split(" ", 1)[-1].startswith("Exchange"))


def deliveries(spark):
    """Notes on shops in eight deliveries, made up for the test; some repeat within a delivery, some sets repeat."""
    rng, start = random.Random(3), datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(d, start + timedelta(hours=9 * d), f"s{s}", rng.choice(["a", "b", None])) for d in range(8) for s in range(6) for _ in range(rng.randrange(4))]
    return rows, stage(spark.createDataFrame(rows, "file_id long, at timestamp, shop string, note string"), MODEL, LoadStamp.of_delivery("at", "made.up"))


def test_deliveries_shuffle_texts_once(spark):
    rows, staged = deliveries(spark)
    vault = new_vault(spark, "shop_deliveries")
    create_model_tables(vault, MODEL, staged.schema)
    found = inserted_rows(staged, MODEL, "shop_sat", vault.read("shop_sat"), "file_id")
    assert shuffles_of(found, "note") == 1
    want, last = [], {}
    for d in range(8):
        for shop in {r[2] for r in rows if r[0] == d}:
            notes = {r[3] for r in rows if r[0] == d and r[2] == shop}
            if last.get(shop) != notes:
                want += [(d, n or "") for n in notes]
            last[shop] = notes
    got = [((r["LDTS"].astimezone(timezone.utc) - datetime(2024, 1, 1, tzinfo=timezone.utc)) // timedelta(hours=9), r["note"] or "") for r in found.collect()]
    assert sorted(got) == sorted(want)


def test_cleaning_shuffles_texts_once(spark):
    schema = "hk string, note string, HDIFF string, LDTS timestamp"
    day = lambda n: datetime(2024, 1, n, tzinfo=timezone.utc)
    sat = spark.createDataFrame([("k", "x", "1", day(1)), ("k", "x", "1", day(2)), ("k", "y", "2", day(3)), ("k", "x", "1", day(4))], schema)
    kept = changed_sets(sat, "hk", "HDIFF", "LDTS")
    assert shuffles_of(kept, "note") == 1
    assert sorted(r["LDTS"].astimezone(timezone.utc).day for r in kept.collect()) == [1, 3, 4]


def test_busy_days_are_split_by_key(spark):
    sat = spark.range(40).select(F.format_string("k%d", "id").alias("hk"), F.lit("1").alias("HDIFF"), F.lit(datetime(2024, 1, 1)).alias("LDTS"))
    kept = rows_of_sets(sat, sat.where("hk < 'k3'"), ["hk", "LDTS"], "HDIFF", "LDTS", most=10)
    assert {r["hk"] for r in kept.collect()} == {r["hk"] for r in sat.where("hk < 'k3'").collect()}


def test_first_load_compares_with_nothing(spark, monkeypatch):
    from vaultweave.plans import load

    compared = []
    for name in ("hub_delta", "satellite_set_delta"):
        monkeypatch.setattr(load, name, lambda *a, f=getattr(load, name): compared.append(f.__name__) or f(*a))
    vault = new_vault(spark, "shop_first")
    rows = stage(spark.createDataFrame([("s", "x"), ("s", "x"), ("s", None), ("t", "y")], "shop string, note string"), MODEL, stamp("made.up"))
    load_batch(vault, MODEL, rows)
    assert not compared and vault.read("shop_hub").count() == 2 and vault.read("shop_sat").count() == 3
    load_batch(vault, MODEL, rows)
    assert compared == ["hub_delta", "satellite_set_delta"] and vault.read("shop_sat").count() == 3


def test_wide_rows_keep_the_same_row(spark):
    df = spark.createDataFrame([("k", "b"), ("k", None), ("k", "a"), ("l", "c"), (None, "d"), (None, "d")], "k string, text string")
    assert sorted(map(str, dedup_wide_rows(df, ["k"]).collect())) == sorted(map(str, dedup_rows(df.withColumn("one", F.lit(1)), ["k"], ["text"]).drop("one").collect()))


def test_number_keys_are_shuffled_without_hashes(spark):
    model = Model("made.up", (Field("a", targets=("a_hub",)), Field("b", targets=("b_hub",))),
                  (Table("a_hub", "hub", "hk_a", hkey=("a",)), Table("b_hub", "hub", "hk_b", hkey=("b",)), Table("ab_link", "link", "lk_ab", link_objects=("a_hub", "b_hub"))))
    staged = stage(spark.createDataFrame([(1, 2), (1, 2), (12, None), (1, 3), (None, None)], "a long, b int"), model, stamp("made.up"))
    for table in ("a_hub", "b_hub", "ab_link"):
        found, want = distinct_key_rows(staged, model, table), target_rows(staged, model, table)
        assert found.columns == want.columns and not shuffles_of(found, model.table(table).key_column)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_ordered_batches_are_judged_in_one_pass(spark):
    """Against the rule told in words: stale rows are not after what is stored, others insert where the value changes."""
    rng = random.Random(5)
    at = lambda n: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=n)
    stored = [(f"k{k}", at(rng.randrange(60)), n, rng.choice("xy")) for n, k in enumerate([0, 0, 1, 1, 2])]
    batch = [(f"k{rng.randrange(5)}", at(rng.randrange(100)), 100 + n, rng.choice("xy")) for n in range(80)]
    want, last = {}, {}
    for k, t, _, h in sorted(stored, key=lambda r: (r[1], r[2])):
        last[k] = (t, h)
    reached = {k: t for k, (t, _) in last.items()}
    for k, t, n, h in sorted(batch, key=lambda r: (r[1], r[2])):
        if t <= max(reached.get(k, at(0)), at(20)):
            want[n] = "stale"
        else:
            want[n] = None if k in last and last[k][1] == h else "insert"
            last[k] = (t, h)
    frame = lambda rows: spark.createDataFrame(rows, "hk string, at timestamp, n long, HDIFF string")
    found = judged_in_order(frame(batch), frame(stored), "hk", ["at", "n"], "HDIFF", F.lit(at(20)))
    assert {r["n"]: r["_outcome"] for r in found.collect()} == want
