"""A table kept in buckets of addresses: a new version rewrites only the buckets that changed.

The rows of each interface are dealt over a fixed number of buckets by a hash
of their key.  A version of the table is a manifest, one row per bucket with
the folder that holds its rows; a new version names new folders for the
buckets it was given and the old folders for all others.  Manifests are
published all at once, so readers never see half a version.  One writer at a
time: of two that start from the same version, the later one wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arpledger.sources import snapshots

MANIFEST = "interface string, bucket int, folder string"
BUCKETS = 16

Bucket = tuple[str, int]


class BucketTable:
    """The table at ``root``, whose rows have the column ``ifname`` and the columns ``key``.

    ``buckets`` is the number of buckets per interface; it must stay the same for one table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return bool(snapshots.complete_versions(self.spark, f"{self.root}/manifest"))

    def folders(self) -> dict[Bucket, str]:
        """Where the newest version keeps each bucket that has rows: interfaces times buckets at most."""
        if not self.exists():
            return {}
        manifest = self.spark.read.schema(MANIFEST).parquet(snapshots.latest_version(self.spark, f"{self.root}/manifest"))
        return {(r.interface, r.bucket): r.folder for r in manifest.collect()}

    def touched(self, df: DataFrame) -> set[Bucket]:
        """Buckets that the rows of ``df`` belong to."""
        return {(r.ifname, r.bucket) for r in df.select("ifname", self.bucket().alias("bucket")).distinct().collect()}

    def read(self, only: Iterable[Bucket] | None = None) -> DataFrame:
        """Rows of the newest version, or of some of its buckets."""
        folders = self.folders()
        paths = [f"{self.root}/{folders[b]}" for b in (folders if only is None else only) if b in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, replaced: Iterable[Bucket]) -> None:
        """Publish a version in which the rows of ``df`` take the place of the ``replaced`` buckets."""
        version = f"rows/{uuid.uuid4().hex}"
        # A bucket with very many rows is split over several tasks, small ones share one.
        (df.select(*self.schema.names, F.col("ifname").alias("interface"), self.bucket().alias("bucket"))
         .hint("rebalance", "interface", "bucket").write.partitionBy("interface", "bucket").parquet(f"{self.root}/{version}"))
        gone = set(replaced)
        kept = {b: folder for b, folder in self.folders().items() if b not in gone}
        rows = [(*b, folder) for b, folder in (kept | self._written(version)).items()]
        snapshots.publish(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.root}/manifest")

    def _written(self, version: str) -> dict[Bucket, str]:
        found = {}
        for interface in snapshots.child_folders(self.spark, f"{self.root}/{version}"):
            for bucket in snapshots.child_folders(self.spark, f"{self.root}/{version}/{interface}"):
                found[unquote(interface.partition("=")[2]), int(bucket.partition("=")[2])] = f"{version}/{interface}/{bucket}"
        return found
