"""Frame streams and helpers to run a streaming job to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from arpledger.schemas import FRAMES
from arpledger.sources.snapshots import _fs

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed frame files as a stream with the declared schema.

    ``path`` is a folder that frame files land in, or a single landed file.
    """
    reader = spark.readStream.schema(FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent = p.getParent().toString()
        name = p.getName()
        # A one-character class turns the file name into a pattern the
        # folder-based stream source accepts.
        return reader.option("basePath", parent).parquet(f"{parent}/[{name[0]}]{name[1:]}")
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter) -> None:
    """Start an ``availableNow`` stream, wait until all that has landed is processed, and re-raise its failure.

    Keyed state is kept in RocksDB: on disk, and read for the keys of a batch only.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
