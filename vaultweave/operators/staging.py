"""Staging and the split of a staged source into hub, link and satellite rows.

A source is staged once: every table's key column and the audit columns are
added in a single projection.  Each target is then a ``select`` of that frame,
so there are no joins: the keys are already on the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.functions.audit import LoadStamp
from vaultweave.functions.hashing import SEP, with_hashes
from vaultweave.functions.render import NULL_TOKEN
from vaultweave.model import HUB, LINK, SAT, Model
from vaultweave.operators.dedup import dedup_rows


def stage_keys(
    df: DataFrame, model: Model, delimiter: str = SEP, null_token: str = NULL_TOKEN, legacy_last_parent: bool = False
) -> DataFrame:
    """Add every table's key column in one pass; tables sharing a key name share the column.

    Key columns are never null: a null business-key part hashes as the null token.
    ``legacy_last_parent`` reproduces keys of older loaders that hashed a link on
    its last parent's business key only.
    """
    keys: dict[str, list[str]] = {}
    for kc, fields in model.key_columns().items():
        if legacy_last_parent:
            link = next((t for t in model.tables if t.key_column == kc and t.stereotype == LINK), None)
            if link is not None:
                fields = model.business_key(link.link_objects[-1])
        keys[kc] = fields
    return with_hashes(df, keys, delimiter, null_token)


def stage(df: DataFrame, model: Model, stamp: LoadStamp, check: bool = True, **kw) -> DataFrame:
    """Source columns plus every vault key and the audit columns, computed in one pass.

    A source column whose name equals a key or audit column, ignoring case, is an
    error rather than a silent replacement.
    """
    if check:
        model.validate(df.columns)
    return stage_keys(df, model, **kw).withColumns(stamp.columns(model.audit))


def key_fields_present(model: Model, table: str) -> Column:
    cond = F.lit(True)
    for f in model.business_key(table):
        cond = cond & F.col(f"`{f}`").isNotNull()
    return cond


def valid_rows(df: DataFrame, model: Model, table: str) -> DataFrame:
    """Rows that may enter ``table``: every business-key field is non-null.

    The key hash itself is never null, so the test is on the key fields.
    """
    return df.where(key_fields_present(model, table))


def add_hdiff(df: DataFrame, model: Model, table: str, delimiter: str = SEP, null_token: str = NULL_TOKEN) -> DataFrame:
    """Add the satellite's change hash over its attributes (never its key, order or audit values)."""
    return with_hashes(df, {model.audit.hdiff: model.satellite_attributes(table)}, delimiter, null_token)


def target_columns(model: Model, table: str) -> list[str]:
    """Column layout of a vault table (without its storage partition column)."""
    t = model.table(table)
    routed = [f.name for f in model.routed(table)]
    a = model.audit
    if t.stereotype == HUB:
        return [t.key_column, *routed, *a.audit()]
    if t.stereotype == LINK:
        return [t.key_column, *model.parent_keys(table), *routed, *a.audit()]
    attrs = model.satellite_attributes(table)
    return [t.key_column, *attrs, *t.order_by, a.hdiff, *a.audit()]


def target_rows(staged: DataFrame, model: Model, table: str, dedup: bool = True, per_load: Sequence[str] = ()) -> DataFrame:
    """Rows of one vault table from a staged frame.

    Hubs and links keep one row per key, satellites one per (key, HDIFF) -- or per
    (key, ordering value, HDIFF) when the satellite has an ordering column.
    ``per_load`` names columns identifying a load when a frame carries several
    loads; deduplication then happens within each load.
    """
    t = model.table(table)
    rows = valid_rows(staged, model, table)
    if t.stereotype == SAT:
        rows = add_hdiff(rows, model, table)
    cols = target_columns(model, table)
    proj = rows.select(*[F.col(f"`{c}`") for c in [*cols, *[p for p in per_load if p not in cols]]])
    if not dedup:
        return proj
    per_load = list(per_load)
    if t.stereotype == SAT:
        unique = [t.key_column, *t.order_by, model.audit.hdiff]
    else:
        unique = [t.key_column]
    return dedup_rows(proj, [*unique, *per_load])


def distinct_key_rows(staged: DataFrame, model: Model, table: str) -> DataFrame:
    """One load's rows of a hub or link, as :func:`target_rows` gives them, for keys hashed with the default delimiter.

    Different whole numbers never share a hash, so keys made of them are made distinct by value and hashed
    afterwards; the shuffle then carries no hashes.
    """
    fields, cols = model.business_key(table), target_columns(model, table)
    types = {f.name: f.dataType for f in staged.schema}
    if not all(isinstance(types.get(f), T.IntegralType) for f in fields) or not {f.name for f in model.routed(table)} <= set(fields):
        return target_rows(staged, model, table)
    rows = valid_rows(staged, model, table).select(*fields, *model.audit.audit()).distinct()
    return with_hashes(rows, {k: v for k, v in model.key_columns().items() if k in cols}).select(*cols)
