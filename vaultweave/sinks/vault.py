"""Vault tables in the session catalog: create, append by name, read, refresh.

Tables are Parquet, partitioned by the UTC day of their LDTS (``load_date``),
and live in one database per vault.  Appends are positional in Spark
(``insertInto``), so every append first selects the stored column order by name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.functions.audit import load_date
from vaultweave.model import AUDIT, Model
from vaultweave.operators.staging import target_columns
from vaultweave.session import shared_root


class VaultTableMissing(RuntimeError):
    pass


class Difference(NamedTuple):
    """One column in which a stored table differs from its model; the type is null where the column is absent."""

    target: str
    column_name: str
    difference: str  # missing: only in the model, extra: only in the table, type
    model_type: str | None
    stored_type: str | None


class ModelChanged(ValueError):
    """Stored tables no longer have the columns and types of their model; ``differences`` lists them all."""

    def __init__(self, differences: Sequence[Difference]):
        super().__init__("vault tables differ from the model: " + "; ".join(
            f"{d.target}.{d.column_name} ({d.difference}, model {d.model_type}, stored {d.stored_type})" for d in differences))
        self.differences = list(differences)


def _ddl(schema: T.StructType, comments: dict[str, str] | None = None) -> str:
    parts = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        note = (comments or {}).get(f.name)
        if note:
            col += " COMMENT '" + note.replace("'", "\\'") + "'"
        parts.append(col)
    return ", ".join(parts)


class Vault:
    """One database of vault tables under a location.

    Tables can be rebuilt while they are read (:meth:`rebuilt`).  The database's properties then say under
    which name each of them is stored at present.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.building: dict[str, str] = {}
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    def database_of(self, table: str) -> str:
        return self.database

    def stored_name(self, table: str) -> str:
        """The table's name in its database."""
        return self.building.get(table) or self._properties(self.database_of(table)).get(f"current.{table}", table)

    def name(self, table: str) -> str:
        return f"`{self.database_of(table)}`.`{self.stored_name(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database_of(table)}.{self.stored_name(table)}")

    def _properties(self, database: str) -> dict[str, str]:
        told = dict(self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect())
        return dict(re.findall(r"\(((?:current|building)[.]\w+),(\w*)\)", told.get("Properties") or ""))

    @contextmanager
    def rebuilt(self, tables: Sequence[str]) -> Iterator[Vault]:
        """A vault in which the given tables are missing, to be built anew; they replace the old ones on leaving.

        Until then, and after a stop at any point, readers find the old tables complete.  All tables of a
        database change over in one step of the catalog.  The next rebuild removes what a stopped one left.
        """
        new, run = copy(self), uuid.uuid4().hex[:8]
        new.building = {t: f"{t}__{run}" for t in tables}
        databases = {self.database_of(t): [u for u in tables if self.database_of(u) == self.database_of(t)] for t in tables}
        for database, members in databases.items():
            known = self._properties(database)
            for t in members:
                if left := known.get(f"building.{t}"):
                    self.spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{left}`")
            self._set(database, {f"building.{t}": new.building[t] for t in members})
        yield new
        old = [self.name(t) for t in tables]
        for database, members in databases.items():
            self._set(database, {f"current.{t}": new.building[t] for t in members} | {f"building.{t}": "" for t in members})
        for name in old:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _set(self, database: str, properties: Mapping[str, str]) -> None:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ({pairs})")

    def create(self, table: str, schema: T.StructType, partition: str | None = AUDIT.load_date,
               comments: dict[str, str] | None = None) -> None:
        """Create the table if missing, partitioned by ``partition``, which then is its last column."""
        cols = list(schema.fields)
        if partition and partition not in schema.fieldNames():
            cols.append(T.StructField(partition, T.DateType()))
        part = f" PARTITIONED BY (`{partition}`)" if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(T.StructType(cols), comments)}) USING parquet "
            f"OPTIONS (compression 'zstd'){part}"
        )

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def append(self, table: str, rows: DataFrame, together: bool = False) -> None:
        """Append rows by column name.

        With ``together`` the rows of a storage partition already lie in few tasks, as those of a single load
        do, and are written from where they are.

        Fails, writing nothing, when the table is missing or when its columns are not those of ``rows``.
        """
        if not self.exists(table):
            raise VaultTableMissing(f"vault table {self.database}.{table} does not exist")
        cols = self.columns(table)
        if AUDIT.load_date in cols and AUDIT.load_date not in rows.columns:
            rows = rows.withColumn(AUDIT.load_date, load_date())
        missing = [c for c in cols if c not in rows.columns]
        if missing:
            raise ValueError(f"rows for {table} lack columns {missing}")
        unknown = [c for c in rows.columns if c not in cols]
        if unknown:
            raise ValueError(f"vault table {table} lacks columns {unknown}")
        rows = rows.select(*[F.col(f"`{c}`") for c in cols])
        if not together:
            # rebalance brings a partition's rows together and splits hot partitions before the write
            rows = rows.hint("rebalance", *([AUDIT.load_date] if AUDIT.load_date in cols else []))
        rows.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def rewrite(self, table: str, rows: DataFrame) -> None:
        """Replace all rows of a table; ``rows`` must not come from it."""
        rows.select(*[F.col(f"`{c}`") for c in self.columns(table)]).write.mode("overwrite").insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def drop_partition(self, table: str, partition: str, value: object) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`{partition}` = '{value}')")
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, partition: str, rows: DataFrame, values: Iterable = ()) -> None:
        """Replace each partition that ``rows`` has a value of, and drop those of ``values`` that it has no row for.

        Other partitions are neither read nor written.  ``rows`` may come from the table itself.
        """
        shared_root(self.spark)
        rows = rows.select(*[F.col(f"`{c}`") for c in self.columns(table)]).checkpoint()
        session, mode = rows.sparkSession, "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(mode)
        session.conf.set(mode, "dynamic")
        try:
            rows.hint("rebalance", partition).write.mode("overwrite").insertInto(self.name(table))
        finally:
            session.conf.set(mode, before)
        self.spark.catalog.refreshTable(self.name(table))
        if values := set(values):
            for value in values - {row[0] for row in rows.select(partition).distinct().collect()}:
                self.drop_partition(table, partition, value)

    def read(self, table: str) -> DataFrame:
        """The stored rows.  Appends refresh this session's file listing, also when the
        rows came from another session (such as a streaming micro-batch's)."""
        return self.spark.table(self.name(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def tables(self) -> list[str]:
        """Names of all tables stored in the database, also of those being built."""
        return [t.name for t in self.spark.catalog.listTables(self.database)]


class SchemaVault(Vault):
    """A vault whose tables lie in several databases, one for each schema of a model."""

    def __init__(self, spark: SparkSession, databases: Mapping[str, str], schema_of: Mapping[str, str], location: str | None = None):
        for schema, database in databases.items():
            super().__init__(spark, database, f"{location}/{schema}" if location else None)
        self.databases, self.schema_of = dict(databases), dict(schema_of)

    def database_of(self, table: str) -> str:
        return self.databases[self.schema_of[table]]


def table_schema(model: Model, table: str, staged: T.StructType) -> T.StructType:
    """Stored schema of a model table, typed from the staged frame."""
    by_name = {f.name: f.dataType for f in staged.fields}
    a = model.audit
    types = {a.hdiff: T.StringType(), a.ldts: T.TimestampType(), a.rsrc: T.StringType(),
             a.is_deleted: T.BooleanType(), a.job_instance: T.LongType()}
    fields = []
    for c in target_columns(model, table):
        dt = types.get(c) or by_name.get(c)
        if dt is None:
            f = model.field(c)
            dt = f.spark_type if f else T.StringType()
        fields.append(T.StructField(c, dt))
    return T.StructType(fields)


def model_differences(vault: Vault, model: Model, staged: T.StructType, tables: Iterable[str] | None = None) -> list[Difference]:
    """How the stored tables differ from the model, by column.

    Column order, the case of names and the storage partition are no difference, nor is a missing table.
    """
    found = []
    for t in (tables or [t.name for t in model.tables]):
        if not vault.exists(t):
            continue
        named = lambda schema: {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema if f.name != model.audit.load_date}
        wanted, stored = named(table_schema(model, t, staged)), named(vault.read(t).schema)
        for key, (name, kind) in (stored | wanted).items():
            if key not in stored:
                found.append(Difference(t, name, "missing", kind, None))
            elif key not in wanted:
                found.append(Difference(t, name, "extra", None, kind))
            elif stored[key][1] != kind:
                found.append(Difference(t, name, "type", kind, stored[key][1]))
    return found


def create_model_tables(vault: Vault, model: Model, staged: T.StructType, tables: Iterable[str] | None = None) -> None:
    """Create every model table that is missing, with field descriptions as column comments.

    Fails before it creates anything when stored tables no longer have the model's columns and types.
    """
    tables = list(tables or [t.name for t in model.tables])
    if differences := model_differences(vault, model, staged, tables):
        raise ModelChanged(differences)
    comments = {f.name: f.description for f in model.fields if f.description}
    for t in tables:
        if not vault.exists(t):
            vault.create(t, table_schema(model, t, staged), comments=comments)


def full_refresh(vault: Vault, model: Model, staged: T.StructType, rows: dict[str, DataFrame]) -> None:
    """Create only this model's tables anew in ``vault``, partitioned, and write all rows."""
    create_model_tables(vault, model, staged)
    for t in model.load_order():
        if t.name in rows:
            vault.append(t.name, rows[t.name])


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest key, without storing anything (a top-k, not a sort)."""
    return df.orderBy(F.col(key)).limit(n)


def vault_rows(vault: Vault, model: Model, tables: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Stored rows of model tables as (target, hash_key, hdiff, LDTS, *extra)."""
    out = None
    a = model.audit
    for t in model.tables:
        if tables is not None and t.name not in tables:
            continue
        df = vault.read(t.name)
        hd = F.col(a.hdiff) if t.stereotype == "sat" else F.lit(None).cast("string")
        sel = df.select(F.lit(t.name).alias("target"), F.col(t.key_column).alias("hash_key"), hd.alias("hdiff"),
                        *[(F.col(e) if e in df.columns else F.lit(None)).alias(e) for e in extra],
                        F.col(a.ldts).alias("LDTS"))
        out = sel if out is None else out.unionByName(sel)
    return out
