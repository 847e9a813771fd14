"""Rebalance rows across partitions before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def rebalance(df: DataFrame, *columns: str, salt_buckets: int = 4) -> DataFrame:
    """Rebalance by ``columns``, keeping small groups in few partitions and splitting large ones.

    Spark sizes partitions in bytes. Salting also splits groups with many rows but few bytes into
    up to ``salt_buckets`` buckets.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % salt_buckets)
    return salted_df.hint("rebalance", *columns, "_salt").drop("_salt")
