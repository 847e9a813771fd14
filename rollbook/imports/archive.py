"""Archive a completed term to a catalog, bucketing the marks so that reports avoid a shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rollbook.session import run_concurrently, shuffle_partitions
from rollbook.sources.layout import rebalance
from rollbook.sources.schemas import SCHOOL_TABLES, enforce_schema
from rollbook.sources.tables import Tables

# Join keys between each marks table and the roster.
_BUCKET_KEYS = {
    "homeroom_marks": ("student_id", "year_group_id"),
    "class_marks": ("student_id", "class_id"),
}


def _save_table(rows: DataFrame, database: str, name: str, buckets: int) -> None:
    writer = rows.write
    if keys := _BUCKET_KEYS.get(name):
        # Rebalance first, or every task would write a file for every date and bucket.
        bucketed_df = rows.withColumn("_bucket", pmod(F.hash(*keys), lit(buckets)))
        rebalanced_df = rebalance(bucketed_df, "date", "_bucket").drop("_bucket")
        writer = (
            rebalanced_df.write.partitionBy("date")
            .bucketBy(buckets, *keys)
            .sortBy(*keys)
        )
    writer.saveAsTable(f"{database}.{name}", format="parquet", mode="ignore")


def archive_tables(
    spark: SparkSession, tables: Tables, database: str, buckets: int | None = None
) -> None:
    """Save the seven school tables to ``database``, to be read with the ``catalog`` format.

    Marks are partitioned by date and bucketed; ``buckets`` defaults to the session's shuffle
    partition count. Shuffling once on write saves every later job a shuffle when joining a large
    roster. Tables that already exist in the database are skipped.
    """
    conformed = {name: enforce_schema(tables[name], name) for name in SCHOOL_TABLES}
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    save = partial(
        _save_table, database=database, buckets=buckets or shuffle_partitions(spark)
    )
    run_concurrently(
        spark, {name: partial(save, df, name=name) for name, df in conformed.items()}
    )
