"""Jobs over archives of classic pcap capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import DEFAULT_SNAPLEN, MICROS_PER_SECOND, SECONDS_PER_DAY, job_dir
from arpledger.operators import decode as dec
from arpledger.operators.numbering import number_rows
from arpledger.operators import tracking as trk
from arpledger.plans.tracking import decoded_frames, sightings_of, triggers_of
from arpledger.sources import capture as cap
from arpledger.sources import snapshots
from arpledger.sources.tables import read_table


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.capture_records(read_table(spark, data_dir, "capture_files"))


def capture_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.capture_status(read_table(spark, data_dir, "capture_files"))


def number_records(records: DataFrame) -> DataFrame:
    """``seq``: 1-based position of each record within its interface by (ts, path, record_no).

    Numbered per (interface, UTC day) and offset by the record counts of the
    interface's earlier days, so one busy interface is spread over many tasks.
    """
    day = F.floor(F.unix_micros("ts") / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("long")
    return number_rows(records, ["ifname"], ["ts", "path", "record_no"], day, "seq").withColumn(
        "seq", F.col("seq").cast("long"))


def capture_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Binding history built end to end from capture files, with sweep retention.

    Records are cut to 128 bytes and numbered per interface; the frames are
    written as a table partitioned by interface and unreadable files are
    reported beside them.
    """
    files = read_table(spark, data_dir, "capture_files")
    root = out_root or job_dir(spark, "capture")
    status = cap.capture_status(files)
    snapshots.publish(status.where(F.col("status") != "ok"), f"{root}/unreadable")
    recs = number_records(cap.capture_records(files))
    frames = dec.cut_frames(recs.select("ifname", "seq", "ts", "wire_len", "frame"), DEFAULT_SNAPLEN)
    path = snapshots.publish(frames, f"{root}/frames", ["ifname"])
    frames = spark.read.schema(frames.schema).parquet(path)
    decoded = decoded_frames(frames)
    runs = trk.build_history(sightings_of(decoded), triggers_of(decoded), read_table(spark, data_dir, "monitors"))
    return runs
