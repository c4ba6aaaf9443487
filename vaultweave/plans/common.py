"""Shared defaults of the shipped jobs: load stamp and work folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vaultweave.functions.audit import LoadStamp, utc
from vaultweave.session import new_name, new_run_dir, prepare
from vaultweave.sinks.vault import Vault

# Load stamp of a one-off initial load: 2024-01-01 00:00:00 UTC, and its epoch seconds as job id.
LOAD_TS = utc(2024, 1, 1)
JOB_ID = 1704067200


def stamp(rsrc: str, load_ts=LOAD_TS, job_id=JOB_ID) -> LoadStamp:
    return LoadStamp(ldts=load_ts, rsrc=rsrc, job_id=job_id)


def new_vault(spark: SparkSession, purpose: str) -> Vault:
    """A fresh vault database for one run, stored under the shared work folder."""
    prepare(spark)
    return Vault(spark, new_name(f"vw_{purpose}"), new_run_dir(spark, purpose))
