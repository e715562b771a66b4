"""Partitioning helpers for workloads where data size is a poor estimate of compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def _count_task_slots(spark: SparkSession) -> int:
    """Estimate how many tasks can run concurrently.

    A cluster may still be adding executors, so its shuffle partition count is used as a lower bound.
    """
    sc = spark.sparkContext
    min_slots = (
        1
        if sc.master.startswith("local")
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(sc.defaultParallelism, min_slots)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for rows that are small but expensive to process.

    Spark would otherwise coalesce them into one partition based on their size.
    """
    return df.repartition(_count_task_slots(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_across_cores`` to a scan that has fewer partitions than there are cores.

    Compressed text can expand 20x when read, so its size on disk understates the work. A scan that already
    has enough partitions, as any large one does, is returned without a shuffle.
    """
    needs_repartition = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df, *keys) if needs_repartition else df


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single row of literals. Unlike ``createDataFrame``, this uses one task and no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )
