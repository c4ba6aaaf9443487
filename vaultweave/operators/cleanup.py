"""Repair of vault tables filled by unfiltered appends.

* Hubs and links keep each key's earliest row (a grouped ``min``, combined
  map-side, so a hot key never sits whole in one task).
* A satellite's rows of one key and LDTS form one load's set.  The first set
  is kept, and each later set whose HDIFF set differs from the set before it.
  Sets are compared by fingerprint; the window runs over one row per
  (key, LDTS), so its length is bounded by the number of loads, not rows.

Cleaning a clean table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.model import SAT, Model
from vaultweave.operators.dedup import dedup_rows, rows_of_sets, set_fingerprint
from vaultweave.sinks.vault import Vault, create_model_tables


def earliest_rows(stored: DataFrame, key: str, ldts: str) -> DataFrame:
    """Each key's earliest row."""
    return dedup_rows(stored, [key], order_by=[ldts])


def changed_sets(stored: DataFrame, key: str, hdiff: str, ldts: str) -> DataFrame:
    """Rows of the (key, LDTS) sets that differ from the key's previous set."""
    fp = set_fingerprint(stored, [key, ldts], hdiff)
    w = Window.partitionBy(key).orderBy(ldts)
    sig = F.struct("fp_n", "fp_x1", "fp_x2")
    keep = (fp.withColumn("_prev", F.lag(sig).over(w))
            .where(F.col("_prev").isNull() | (F.col("_prev") != sig))
            .select(key, ldts))
    return rows_of_sets(stored, keep, [key, ldts], hdiff, ldts)


def clean_tables(dirty: Vault, clean: Vault, model: Model) -> None:
    """Write cleaned copies of every model table from ``dirty`` into ``clean``; ``dirty`` is only read."""
    a = model.audit
    for t in model.load_order():
        stored = dirty.read(t.name)
        if t.stereotype == SAT:
            rows = changed_sets(stored, t.key_column, a.hdiff, a.ldts)
        else:
            rows = earliest_rows(stored, t.key_column, a.ldts)
        create_model_tables(clean, model, stored.schema, [t.name])
        clean.append(t.name, rows, together=t.stereotype == SAT)
