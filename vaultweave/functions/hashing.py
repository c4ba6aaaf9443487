"""MD5 hash keys over rendered column values.

``H(c1, ..., cn) = lower-hex MD5(UTF-8(render(c1) + SEP + ... + render(cn)))``.

Nulls render as a token, so ``(a, null)`` and ``(null, a)`` get different keys
and a key is never null.  Values holding the delimiter can collide; callers who
need injective keys over free text use :func:`escaped_hash_columns`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.functions.render import NULL_TOKEN, add_double_text, render

SEP = "|"


def _field_types(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, T.DataType]]:
    by_name = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for c in cols:
        f = by_name.get(c.lower())
        if f is None:
            raise KeyError(f"column {c!r} is not in the frame; columns are {df.columns}")
        out.append((f.name, f.dataType))
    return out


def _is_double(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def with_hashes(
    df: DataFrame,
    specs: Mapping[str, Sequence[str]],
    delimiter: str = SEP,
    null_token: str = NULL_TOKEN,
    escaped: bool = False,
) -> DataFrame:
    """Add one hash column per entry of ``specs`` (name -> columns hashed, in order).

    Double columns are rendered once each, ahead of the hashes, and shared by all
    hashes that use them.  With ``escaped`` every non-null value has backslashes
    doubled and the delimiter escaped, so the joined text is injective.
    """
    for name, cols in specs.items():
        if not cols:
            raise ValueError(f"hash {name!r} needs at least one column")
    typed = {c: _field_types(df, [c])[0] for cols in specs.values() for c in cols}
    temps: dict[str, str] = {}
    out = df
    for i, (c, (real, dt)) in enumerate(typed.items()):
        if _is_double(dt) and real not in temps:
            temps[real] = f"__dbl_{i}"
            out = add_double_text(out, real, temps[real])

    def part(c: str) -> Column:
        real, dt = typed[c]
        value = F.col(f"`{real}`")
        text = F.col(temps[real]) if real in temps else render(value, dt, null_token)
        text = F.coalesce(text, F.lit(null_token))
        if escaped:
            text = F.when(value.isNull(), F.lit(null_token)).otherwise(escape_text(text, delimiter))
        return text

    hashes = {name: F.md5(F.concat_ws(delimiter, *[part(c) for c in cols])) for name, cols in specs.items()}
    return out.withColumns(hashes).drop(*temps.values())


def escape_text(c: Column, delimiter: str = SEP) -> Column:
    """Double every backslash, then put a backslash before every delimiter."""
    doubled = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(delimiter), F.lit("\\" + delimiter))


def hash_columns(
    df: DataFrame, name: str, cols: Sequence[str], delimiter: str = SEP, null_token: str = NULL_TOKEN
) -> DataFrame:
    """Add or replace column ``name`` with the hash of ``cols``; an empty list adds nothing."""
    if not cols:
        return df
    return with_hashes(df, {name: list(cols)}, delimiter, null_token)


def escaped_hash_columns(
    df: DataFrame, name: str, cols: Sequence[str], delimiter: str = SEP, null_token: str = NULL_TOKEN
) -> DataFrame:
    """Hash with opt-in escaping; values without backslash or delimiter hash as :func:`hash_columns`."""
    return with_hashes(df, {name: list(cols)}, delimiter, null_token, escaped=True)


def hash_row(df: DataFrame, name: str, cols: Sequence[str] | None = None, null_token: str = NULL_TOKEN) -> DataFrame:
    """Fingerprint every row over ``cols`` (all columns in table order by default)."""
    return hash_columns(df, name, list(cols) if cols is not None else list(df.columns), null_token=null_token)
