"""A declarative Data Vault model: source fields, hubs, links and satellites.

The model is an ordinary argument of the loading functions.  One for several sources
and schemas is written as data, see :mod:`vaultweave.plans.sources`.  The table kind
always comes from its ``stereotype``, never from its name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import types as T

HUB, LINK, SAT = "hub", "link", "sat"


@dataclass(frozen=True)
class AuditNames:
    """Names of the technical columns every vault table carries."""

    hdiff: str = "HDIFF"
    ldts: str = "LDTS"
    rsrc: str = "RSRC"
    is_deleted: str = "META_IS_DELETED"
    job_instance: str = "META_JOB_INSTANCE_ID"
    load_date: str = "load_date"

    def audit(self) -> list[str]:
        return [self.ldts, self.rsrc, self.is_deleted, self.job_instance]

    def all(self) -> list[str]:
        return [self.hdiff, *self.audit(), self.load_date]


AUDIT = AuditNames()

# Declared model types and the Spark types they are held in.
DECLARED_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOL": T.BooleanType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    technical_type: str = "STRING"
    targets: tuple[str, ...] = ()
    description: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return DECLARED_TYPES[self.technical_type.upper()]


@dataclass(frozen=True)
class Table:
    name: str
    stereotype: str
    key_column: str
    hkey: tuple[str, ...] = ()
    parent: str | None = None
    link_objects: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()  # satellite ordering columns, stored but not hashed


@dataclass(frozen=True)
class Model:
    record_source: str
    fields: tuple[Field, ...]
    tables: tuple[Table, ...]
    schema_name: str = "vault"
    audit: AuditNames = field(default=AUDIT)

    # ----------------------------------------------------------------- lookup
    def table(self, name: str) -> Table:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"table {name!r} is not in the model")

    def of_kind(self, stereotype: str) -> list[Table]:
        return [t for t in self.tables if t.stereotype == stereotype]

    def load_order(self) -> list[Table]:
        """Hubs, then links (parents first), then satellites."""
        links: list[Table] = []
        pending = self.of_kind(LINK)
        while pending:
            ready = [t for t in pending if all(self.table(p).stereotype == HUB or self.table(p) in links
                                               for p in t.link_objects)]
            links.extend(ready)
            pending = [t for t in pending if t not in ready]
        return [*self.of_kind(HUB), *links, *self.of_kind(SAT)]

    def business_key(self, name: str) -> list[str]:
        """Source fields a table's key is hashed over, in order.

        A hub hashes its ``hkey``; a link its parents' business keys flattened in
        ``link_objects`` order (recursing through links of links); a satellite
        shares its parent's key.
        """
        t = self.table(name)
        if t.stereotype == HUB:
            return list(t.hkey)
        if t.stereotype == LINK:
            out: list[str] = []
            for p in t.link_objects:
                out.extend(self.business_key(p))
            return out
        return self.business_key(t.parent)

    def routed(self, name: str) -> list[Field]:
        return [f for f in self.fields if name in f.targets]

    def field(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def parent_keys(self, name: str) -> list[str]:
        """Key columns of a link's direct parents, in ``link_objects`` order."""
        return [self.table(p).key_column for p in self.table(name).link_objects]

    def satellite_attributes(self, name: str) -> list[str]:
        """Fields a satellite stores and hashes into HDIFF (not its ordering column)."""
        t = self.table(name)
        return [f.name for f in self.routed(name) if f.name not in t.order_by]

    def key_columns(self) -> dict[str, list[str]]:
        """Every distinct key column with the fields it hashes."""
        out: dict[str, list[str]] = {}
        for t in self.tables:
            fields = self.business_key(t.name)
            prev = out.get(t.key_column)
            if prev is not None and prev != fields:
                raise ValueError(f"key column {t.key_column!r} is used with two different business keys")
            out[t.key_column] = fields
        return out

    # ------------------------------------------------------------- validation
    def validate(self, source_columns: Iterable[str] | None = None) -> Model:
        names = [t.name for t in self.tables]
        dupes = {n for n in names if names.count(n) > 1}
        if dupes:
            raise ValueError(f"duplicate table names: {sorted(dupes)}")
        for t in self.tables:
            if t.stereotype not in (HUB, LINK, SAT):
                raise ValueError(f"table {t.name!r} has unknown stereotype {t.stereotype!r}")
            if t.stereotype == HUB and not t.hkey:
                raise ValueError(f"hub {t.name!r} has no business key")
            if t.stereotype == SAT:
                if t.parent not in names:
                    raise ValueError(f"satellite {t.name!r} has unknown parent {t.parent!r}")
                if self.table(t.parent).stereotype == SAT:
                    raise ValueError(f"satellite {t.name!r} hangs off another satellite")
            if t.stereotype == LINK:
                if not t.link_objects:
                    raise ValueError(f"link {t.name!r} links nothing")
                for p in t.link_objects:
                    if p not in names:
                        raise ValueError(f"link {t.name!r} has unknown parent {p!r}")
                    if self.table(p).stereotype == SAT:
                        raise ValueError(f"link {t.name!r} links a satellite")
        self._check_cycles()
        for f in self.fields:
            for target in f.targets:
                if target not in names:
                    raise ValueError(f"field {f.name!r} targets unknown table {target!r}")
            if f.technical_type.upper() not in DECLARED_TYPES:
                raise ValueError(f"field {f.name!r} has unknown type {f.technical_type!r}")
        self.key_columns()
        if source_columns is not None:
            self._check_source(list(source_columns))
        return self

    def _check_cycles(self) -> None:
        state: dict[str, int] = {}

        def visit(n: str) -> None:
            if state.get(n) == 1:
                raise ValueError(f"the model has a cycle through {n!r}")
            if state.get(n) == 2:
                return
            state[n] = 1
            t = self.table(n)
            for p in (*t.link_objects, *([t.parent] if t.parent else [])):
                visit(p)
            state[n] = 2

        for t in self.tables:
            visit(t.name)

    def _check_source(self, columns: list[str]) -> None:
        lower = {c.lower() for c in columns}
        needed = {f for t in self.tables for f in self.business_key(t.name)}
        needed |= {f.name for f in self.fields if f.targets}
        missing = sorted(n for n in needed if n.lower() not in lower)
        if missing:
            raise ValueError(f"source lacks model fields {missing}")
        added = {t.key_column.lower() for t in self.tables} | {a.lower() for a in self.audit.all()}
        clash = sorted(c for c in columns if c.lower() in added)
        if clash:
            raise ValueError(f"source columns {clash} clash with key or audit columns (names ignore case)")
