"""Jobs that publish data for readers outside the watch: frames without real addresses, and the address directory."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from arpledger.config import job_dir
from arpledger.operators import directory, pseudonyms
from arpledger.operators.history import merge_history
from arpledger.plans.frames import landed_frames
from arpledger.plans.tracking import sightings
from arpledger.sources import snapshots
from arpledger.sources.tables import read_table


def share_frames(spark: SparkSession, data_dir: str, key: bytes | None = None, out_root: str | None = None) -> DataFrame:
    """Accepted frames with pseudonyms for all addresses, written as a table that can leave the house.

    Give the same secret ``key`` again to get the same pseudonyms in a later delivery.  Without one,
    the run draws its own and forgets it, and nobody can link the frames to another delivery.
    """
    shared = pseudonyms.share_frames(landed_frames(spark, data_dir), key or secrets.token_bytes(32))
    return spark.read.schema(pseudonyms.SHARED).parquet(snapshots.publish(shared, out_root or job_dir(spark, "shared_frames")))


def address_directory(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Directory of all addresses and MACs in stored history and the landed frames.

    ``directory.read_directory`` answers a lookup of one address from the published table.
    """
    root = out_root or job_dir(spark, "directory")
    directory.publish_directory(directory.address_directory(merge_history(read_table(spark, data_dir, "ipmap"), sightings(spark, data_dir))), root)
    return directory.read_directory(spark, root)
