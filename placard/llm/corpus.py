"""Corpus table readers and shared helpers for keying documents and attaching operator results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from placard.sources.inputs import input_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Names of the columns returned by ``document_key``.
DOCUMENT_KEY = ("doc_rank", "doc_digest")
_MAX_DOC_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full corpus."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        input_path(data_dir, "documents")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        input_path(data_dir, "benchmark")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key() -> list[Column]:
    """Return the two non-null numeric columns that identify a document and define its sort order."""
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_RANK))
    return [
        rank.alias(DOCUMENT_KEY[0]),
        xxhash64(text_or_empty()).alias(DOCUMENT_KEY[1]),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "new_fields")
    nested = df.select("*", struct_col.alias(temp_name))
    return (
        nested.drop(*nested.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left", sparse: bool = False
) -> tuple[DataFrame, str]:
    """Join materialized results, one row per document key, to the documents as a single struct column.

    Returns the joined DataFrame and the struct column's name. Dense results grow with the corpus, so they always
    use a sort-merge join, where Spark can split skewed keys. Only ``sparse`` results can be broadcast, when their
    files are small enough, which avoids shuffling the texts.
    """
    result_col = unique_column_name(documents, "attached")
    key_col = unique_column_name(documents, "own_key")
    packed = results.select(struct("*").alias(result_col))
    # Precompute the join key so the text is not shuffled if the caller drops it afterwards.
    keyed = documents.select("*", struct(*document_key()).alias(key_col))
    join_conditions = [
        col(key_col)[field] == col(result_col)[field] for field in DOCUMENT_KEY
    ]
    return (
        keyed.join(
            packed if sparse else packed.hint("merge"), join_conditions, how
        ).drop(key_col),
        result_col,
    )


def filter_heavy_hitters(counts: DataFrame, max_rows: int) -> DataFrame:
    """Keep rows whose ``count`` is at least ``1 / max_rows`` of the total. At most ``max_rows`` rows can qualify."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(col("count") >= -(-total // max_rows))
