"""Audit columns stamped on every staged row: LDTS, RSRC, deletion flag, job id."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultweave.model import AUDIT, AuditNames


def utc(year: int, month: int = 1, day: int = 1, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def _as_column(value, cast: str | None = None) -> Column:
    c = value if isinstance(value, Column) else F.lit(value)
    return c.cast(cast) if cast else c


@dataclass(frozen=True)
class LoadStamp:
    """The audit values of one load.

    ``ldts`` and ``job_id`` may be constants (one value per run, never read from a
    clock per row) or columns, when one pass loads many deliveries that each
    carry their own arrival time.
    """

    ldts: object
    rsrc: object
    job_id: object
    is_deleted: bool = False

    @classmethod
    def of_delivery(cls, delivered_at: str, rsrc: str) -> LoadStamp:
        """Stamp each row with its delivery's arrival time and its epoch seconds as job id."""
        at = F.col(delivered_at)
        return cls(ldts=at, rsrc=rsrc, job_id=F.unix_seconds(at.cast("timestamp")))

    def columns(self, names: AuditNames = AUDIT) -> dict[str, Column]:
        return {
            names.ldts: _as_column(self.ldts, "timestamp"),
            names.rsrc: _as_column(self.rsrc, "string"),
            names.is_deleted: F.lit(bool(self.is_deleted)),
            names.job_instance: _as_column(self.job_id, "bigint"),
        }


def load_date(names: AuditNames = AUDIT) -> Column:
    """Daily storage partition of a row: the UTC date of its LDTS."""
    return F.to_date(F.to_utc_timestamp(F.col(names.ldts), F.current_timezone()))
