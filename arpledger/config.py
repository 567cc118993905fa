"""Constants of the watch and the helper that finds the job's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# A binding's last-update time moves only when a sighting comes at least this
# many seconds after it (the 8-hour write throttle).
REFRESH_SECONDS = 28800
# Retention sweeps run at most this often, measured on packet time.
SWEEP_SECONDS = 28800
# Default retention of history rows, in days, when an interface sets none.
DEFAULT_RETENTION_DAYS = 30
# Default capture snapshot length in bytes.
DEFAULT_SNAPLEN = 128
# Width of the time buckets that split one address's observations into
# independently sorted pieces (see operators.tracking).
DEFAULT_BUCKET_SECONDS = 3600

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and published
    snapshots below it, so they survive the loss of any executor.  A session on
    one machine that names none gets a folder below its SQL warehouse; on a
    cluster a missing setting is an error, since a local folder would be lost
    with its machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/arpledger-checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/arpledger/{job}/{run_id or uuid.uuid4().hex}"
