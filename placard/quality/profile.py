"""Column profiling: null counts, cardinality and most frequent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, length, lit, posexplode, struct, when


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, plus the maximum length and mode for string columns.

    The table is scanned once. Values are partially aggregated, so a skewed value shuffles only one row per task.
    """
    unpivoted = df.select(
        posexplode(array(*[col(name).cast("string") for name in df.columns]))
    )
    frequencies = unpivoted.toDF("column", "value").groupBy("column", "value").count()
    # Add a zero count for each column so that it still appears in the profile when the table is empty.
    column_indices = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    frequencies = frequencies.union(
        column_indices.select(col("id").cast("int"), lit(None), lit(0))
    )

    value, count = col("value"), col("count")
    string_indices = [
        index for index, (_, dtype) in enumerate(df.dtypes) if dtype == "string"
    ]
    is_string = col("column").isin(string_indices) & value.isNotNull()
    most_frequent = F.min(when(is_string, struct(-count, value, count)))
    profile = frequencies.groupBy("column").agg(
        get(lit(df.columns), "column").alias("column_name"),
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(when(is_string, length(value))).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )
    return profile.drop("column")
