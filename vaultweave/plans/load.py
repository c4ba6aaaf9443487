"""End-to-end loads: stage a source once and load every hub, link and satellite.

Two entry points share the same rules:

* :func:`load_batch` loads one batch (one delivery, one micro-batch) with a
  single load stamp: hubs and links insert keys not stored yet, satellites insert
  rows that differ from the latest stored state.  Re-running a load inserts
  nothing, so a stopped load is resumed by running it again.
* :func:`load_deliveries` loads many deliveries in one pass, with the same
  result as loading them one by one in arrival order.  Each hub or link key is
  inserted by the first delivery holding it; for a satellite without ordering
  column, a delivery inserts a key's row set when the set differs from the one
  the key had in its previous delivery (or in the store).  Only keyed
  aggregates, joins and a window over one row per (key, delivery) are used, so
  the work spreads by key and hot keys are combined map-side.

Tables are written hubs first, then links, then satellites, so a crash never
leaves a satellite row without its parent; a re-run repairs the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.model import HUB, LINK, SAT, Model
from vaultweave.operators.dedup import dedup_rows, dedup_wide_rows, rows_of_sets, set_fingerprint
from vaultweave.operators.delta import (
    hub_delta,
    judged_in_order,
    link_delta,
    satellite_set_delta,
)
from vaultweave.operators.staging import target_columns, target_rows
from vaultweave.session import shared_root
from vaultweave.sinks.vault import Vault, create_model_tables


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Keeps the rows on the executors while several tables are written from them."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _selected(model: Model, tables: Iterable[str] | None):
    wanted = None if tables is None else set(tables)
    return [t for t in model.load_order() if wanted is None or t.name in wanted]


def load_batch(
    vault: Vault,
    model: Model,
    staged: DataFrame,
    tables: Iterable[str] | None = None,
    loaded_through=None,
    set_aside: Callable[[str, DataFrame], None] | None = None,
    key_rows: Callable[[DataFrame, Model, str], DataFrame] = target_rows,
) -> dict[str, DataFrame]:
    """Load one staged batch; returns the stale rows of ordered satellites, by table.

    ``set_aside(table, rows)`` stores them before the satellite's own rows, so that a
    load stopped between the two loses none.

    ``staged`` carries key and audit columns (see :func:`vaultweave.operators.staging.stage`).
    Tables are created when missing.  ``key_rows`` gives a hub's or link's rows.
    """
    create_model_tables(vault, model, staged.schema)
    shared_root(vault.spark)  # stale rows are checkpointed to the shared folder
    stale: dict[str, DataFrame] = {}
    with ExitStack() as used:
        staged = used.enter_context(computed_once(staged))
        for t in _selected(model, tables):
            in_sets = t.stereotype == SAT and not t.order_by
            rows = target_rows(staged, model, t.name, dedup=not in_sets) if t.stereotype == SAT else key_rows(staged, model, t.name)
            stored = vault.read(t.name)
            first = not t.order_by and stored.isEmpty()  # nothing to compare with
            if t.stereotype == HUB:
                delta = rows if first else hub_delta(rows, stored, t.key_column)
            elif t.stereotype == LINK:
                delta = rows if first else link_delta(rows, stored, t.key_column)
            elif t.order_by:
                judged = used.enter_context(computed_once(judged_in_order(
                    rows, stored, t.key_column, t.order_by, model.audit.hdiff, loaded_through)))
                delta, stale_rows = [judged.where(F.col("_outcome") == o).drop("_outcome") for o in ("insert", "stale")]
                # Stale rows are judged against the table before this append; an eager
                # checkpoint fixes them so that later reads do not see the new rows.
                stale[t.name] = stale_rows.checkpoint(eager=True)
                if set_aside:
                    set_aside(t.name, stale[t.name])
            else:
                changed = rows if first else satellite_set_delta(rows, stored, t.key_column, model.audit.hdiff, model.audit.ldts)
                delta = dedup_wide_rows(changed, [t.key_column, model.audit.hdiff])
            # what one load adds to an ordered satellite may lie scattered over many tasks; later loads then read as many files
            vault.append(t.name, delta, together=not t.order_by)
    return stale


def load_deliveries(
    vault: Vault,
    model: Model,
    staged: DataFrame,
    load_id: str,
    tables: Iterable[str] | None = None,
) -> None:
    """Load many deliveries at once, equal to loading them one by one in (LDTS, load_id) order.

    ``staged`` carries each row's own LDTS and job id (its delivery's) and the
    delivery id column ``load_id``.  Satellites with an ordering column are loaded
    by :func:`load_batch` per delivery instead, since their stale rule depends on
    what earlier loads stored.
    """
    create_model_tables(vault, model, staged.schema)
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for t in _selected(model, tables):
            rows = inserted_rows(staged, model, t.name, vault.read(t.name), load_id)
            vault.append(t.name, rows, together=t.stereotype == SAT)
    finally:
        staged.unpersist()


def inserted_rows(staged: DataFrame, model: Model, table: str, stored: DataFrame, load_id: str) -> DataFrame:
    """The rows that loading all deliveries in ``staged`` adds to one table's ``stored`` rows.

    Those of a satellite lie together by storage day.
    """
    t, a, cols = model.table(table), model.audit, target_columns(model, table)
    if t.stereotype in (HUB, LINK):
        rows = target_rows(staged, model, table, dedup=False, per_load=[load_id])
        first = dedup_rows(rows.select(*cols, load_id), [t.key_column], order_by=[a.ldts, load_id])
        return hub_delta(first.drop(load_id), stored, t.key_column)
    if t.order_by:
        raise ValueError(f"satellite {table} has an ordering column; load it per delivery")
    rows = target_rows(staged, model, table, dedup=False, per_load=[load_id])
    sets = _changed_sets(rows, stored, t.key_column, a.hdiff, a.ldts, load_id)
    return rows_of_sets(rows, sets, [t.key_column, load_id], a.hdiff, a.ldts).select(*cols, a.load_date)


def _changed_sets(rows: DataFrame, stored: DataFrame, key: str, hdiff: str, ldts: str, load_id: str) -> DataFrame:
    """The (key, delivery) sets that differ from the key's previous set, with their LDTS.

    Stored sets stand at their own LDTS, ahead of deliveries with the same one, so
    loading any delivery again inserts nothing.
    """
    new_fp = set_fingerprint(rows, [key, load_id, ldts], hdiff).withColumnRenamed(ldts, "_ldts").withColumn("_new", F.lit(1))
    old_fp = (
        set_fingerprint(stored.select(key, hdiff, ldts), [key, ldts], hdiff)
        .join(new_fp.select(key).distinct(), key, "left_semi")
        .select(key, F.lit(None).cast(rows.schema[load_id].dataType).alias(load_id), "fp_n", "fp_x1", "fp_x2",
                F.col(ldts).alias("_ldts"), F.lit(0).alias("_new"))
    )
    seq = new_fp.unionByName(old_fp)
    w = Window.partitionBy(key).orderBy("_ldts", "_new", load_id)
    fp = F.struct("fp_n", "fp_x1", "fp_x2")
    return (
        seq.withColumn("_prev", F.lag(fp).over(w))
        .where((F.col("_new") == 1) & (F.col("_prev").isNull() | (F.col("_prev") != fp)))
        .select(key, load_id, F.col("_ldts").alias(ldts))
    )


def stored_rows(vault: Vault, model: Model, tables: Sequence[str] | None = None) -> DataFrame:
    """All stored rows as (target, hash_key, hdiff, LDTS); hdiff is null for hubs and links."""
    from vaultweave.sinks.vault import vault_rows

    return vault_rows(vault, model, tables)


def quarantine(vault: Vault, table: str, rejects: DataFrame, load_id: str | None = None) -> None:
    """Write rejected rows to a quarantine table, created on first use.

    With ``load_id`` the table is partitioned by load, and a load's rows replace those it left there before;
    other loads are not read.  Otherwise rows that the table holds already are left out.
    """
    if not vault.exists(table):
        vault.create(table, rejects.schema, partition=load_id)
    if load_id:
        vault.replace(table, load_id, rejects)
        return
    stored = vault.read(table)
    vault.append(table, rejects.select(*stored.columns).exceptAll(stored))
