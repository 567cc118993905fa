"""Read the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpledger.config import shared_dir
from arpledger.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (no inference).

    Also makes sure the session has its shared checkpoint folder, which the
    jobs use to cut lineage.
    """
    shared_dir(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
