"""Data checks over staged rows and stored vault tables.

All checks are joins and grouped counts; none collects keys to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.model import LINK, SAT, Model
from vaultweave.operators.staging import key_fields_present, target_rows
from vaultweave.sinks.vault import Vault


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_collisions(staged: DataFrame, model: Model, tables: Sequence[str]) -> DataFrame:
    """(target, hash_key, n_tuples) for keys standing for two or more business-key tuples.

    Business keys are compared exactly; delimiter collisions such as ('a|b', 'c')
    and ('a', 'b|c') show up here.
    """
    frames = []
    for name in tables:
        t = model.table(name)
        fields = model.business_key(name)
        tuples = staged.where(key_fields_present(model, name)).select(t.key_column, *fields).distinct()
        frames.append(
            tuples.groupBy(t.key_column).agg(F.count(F.lit(1)).alias("n_tuples"))
            .where(F.col("n_tuples") > 1)
            .select(F.lit(name).alias("target"), F.col(t.key_column).alias("hash_key"), "n_tuples")
        )
    return _union(frames)


def orphan_keys(vault: Vault, model: Model) -> DataFrame:
    """Link and satellite rows whose parent key is missing from the stored parent table.

    One row per distinct (child_table, child_key, parent_table, parent_key); a link
    missing two parents gives two rows.
    """
    frames = []
    for t in model.tables:
        if t.stereotype == LINK:
            edges = [(p, model.table(p).key_column) for p in t.link_objects]
        elif t.stereotype == SAT:
            edges = [(t.parent, model.table(t.parent).key_column)]
        else:
            continue
        child = vault.read(t.name)
        for parent, pkey in edges:
            parent_keys = vault.read(parent).select(F.col(model.table(parent).key_column).alias("_pk"))
            c = child.select(F.col(t.key_column).alias("child_key"), F.col(pkey).alias("parent_key")).distinct()
            missing = c.join(parent_keys, c["parent_key"] == parent_keys["_pk"], "left_anti")
            frames.append(missing.select(F.lit(t.name).alias("child_table"), "child_key",
                                         F.lit(parent).alias("parent_table"), "parent_key"))
    return _union(frames)


def staged_keys(staged: DataFrame, model: Model, table: str) -> DataFrame:
    """Distinct staged keys of a target: hash keys, or (key, HDIFF) for a satellite."""
    t = model.table(table)
    rows = target_rows(staged, model, table, dedup=False)
    cols = [t.key_column, model.audit.hdiff] if t.stereotype == SAT else [t.key_column]
    return rows.select(*cols).distinct()


def load_reconciliation(staged: DataFrame, vault: Vault, model: Model) -> DataFrame:
    """Per target: distinct staged keys, how many arrived in the vault and how many did not."""
    frames = []
    for t in model.tables:
        keys = staged_keys(staged, model, t.name)
        cols = keys.columns
        stored = vault.read(t.name).select(*cols).distinct().withColumn("_arrived", F.lit(True))
        joined = keys.join(stored, cols, "left")
        frames.append(joined.agg(
            F.count(F.lit(1)).alias("staged_keys"),
            F.count_if(F.col("_arrived").isNotNull()).alias("arrived"),
            F.count_if(F.col("_arrived").isNull()).alias("missing"),
        ).select(F.lit(t.name).alias("target"), "staged_keys", "arrived", "missing"))
    return _union(frames)


def key_completeness(accepted: DataFrame, model: Model) -> DataFrame:
    """Per target: accepted rows kept (every key field non-null) and dropped, in one scan."""
    aggs = []
    for t in model.tables:
        ok = key_fields_present(model, t.name)
        aggs += [F.count_if(ok).alias(f"{t.name}__kept"), F.count_if(~ok).alias(f"{t.name}__dropped")]
    wide = accepted.agg(*aggs)
    stack = ", ".join(f"'{t.name}', `{t.name}__kept`, `{t.name}__dropped`" for t in model.tables)
    return wide.selectExpr(f"stack({len(model.tables)}, {stack}) as (target, kept_rows, dropped_rows)")


def approx_keys_per_load(staged: DataFrame, model: Model, load_id: str, tables: Sequence[str], log_size: int = 14) -> DataFrame:
    """Estimated distinct keys per (load, target), for load monitoring at scale.

    Each target counts rows whose key fields are all non-null.  Counts come from theta
    sketches of up to ``2 ** log_size`` keys, combined map-side: exact while a sketch
    holds all its keys, and within about 1% beyond.
    """
    frames = []
    for name in tables:
        rows = staged.where(key_fields_present(model, name)).select(load_id, F.col(model.table(name).key_column).alias("_k"))
        sketch = F.call_function("theta_sketch_estimate", F.call_function("theta_sketch_agg", F.col("_k"), F.lit(log_size)))
        frames.append(rows.groupBy(load_id).agg(sketch.cast("double").alias("approx_keys")).select(load_id, F.lit(name).alias("target"), "approx_keys"))
    return _union(frames)


