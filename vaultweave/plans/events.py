"""Change histories over an event table: compression and an ordered satellite delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.dedup import satellite_changes
from vaultweave.operators.delta import satellite_ordered_delta
from vaultweave.session import prepare
from vaultweave.sources.tables import read_table

HISTORY_COLS = ["user_id", "ts", "event_id", "event_type"]
ORDER = ["ts", "event_id", "event_type"]
SPLIT_TS = "2024-01-16 00:00:00"


def _history_input(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "events").select(*HISTORY_COLS)
    return ev.where(F.col("user_id").isNotNull()).distinct()


def event_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the events where event_type changes in (ts, event_id, event_type) order.

    Moves back to an earlier value are changes too; nulls compare equal.
    """
    prepare(spark)
    return satellite_changes(_history_input(spark, folder), ["user_id"], ORDER, "event_type")


def event_changes_second_load(spark: SparkSession, folder: str, split_ts: str = SPLIT_TS) -> DataFrame:
    """Ordered satellite delta: events from ``split_ts`` on that change event_type.

    The stored history is the compressed history before ``split_ts``, events without a time first; each user's
    latest stored row is the predecessor of the user's first batch row.
    """
    prepare(spark)
    events = _history_input(spark, folder)
    split = F.lit(split_ts).cast("timestamp_ntz")
    stored = satellite_changes(events.where(F.col("ts").isNull() | (F.col("ts") < split)), ["user_id"], ORDER, "event_type")
    batch = events.where(F.col("ts") >= split)
    inserts, _stale = satellite_ordered_delta(batch, stored, "user_id", ORDER, "event_type")
    return inserts.select(*HISTORY_COLS)


# Plain SQL stating what event_type_changes returns, over the events table: a user's
# first row and every row whose event_type differs (nulls equal) from the row before.
EVENT_TYPE_CHANGES_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL
), w AS (
  SELECT *,
         LAG(event_type) OVER (PARTITION BY user_id
                               ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST) AS prev,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST) AS rn
  FROM d
)
SELECT user_id, ts, event_id, event_type FROM w WHERE rn = 1 OR prev IS DISTINCT FROM event_type
"""
