"""Readers for the input tables, each stored in the data folder as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from placard.schema import TABLE_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inspections table, which has one row per violation cited at a visit."""
    return read_input(spark, data_dir, "inspections")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    reader = (
        create_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # The braces make the path a glob, so the stream accepts a single file as well as a directory.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def query_as_view(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run the SQL ``query``."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query)
