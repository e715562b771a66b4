"""Predefined reports over a directory containing the ``documents`` and ``benchmark`` tables.

Each report runs one operator on the full corpus with production settings and summarizes its output as one narrow
row per document or chunk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from placard.llm.corpus import in_fold, read_benchmark, read_documents, text_or_empty
from placard.llm.decontamination import flag_contaminated
from placard.llm.language_id import identify_language, train_language_profiles
from placard.llm.language_model import score_documents, train_language_model
from placard.llm.line_dedup import dedup_lines
from placard.llm.packing import pack_pieces
from placard.llm.pii import PiiModel, find_personal_data
from placard.llm.quality import evaluate_quality
from placard.llm.secret_scan import (
    build_word_dictionary,
    scan_secrets,
    train_secret_filter,
)
from placard.llm.simhash import find_near_duplicate_groups
from placard.llm.substring_dedup import dedup_substrings
from placard.llm.tokenization import default_tokenizer_file, tokenize_and_chunk

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items and report each one's coverage of its most-leaked item."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).drop("text")


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a model trained with one seventh of the corpus ``held_out``."""
    documents = _read_texts(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    model = train_language_model(documents.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_report(documents: DataFrame, model: PiiModel) -> DataFrame:
    """List each document's ``spans`` as ``kind:start:end``, with per-kind counts and a hash of the ``certain`` ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii", lambda span: span.certain)
    return find_personal_data(documents, model).select(
        "doc_id",
        *[count_spans(kind) for kind in ("email", "ip", "card", "phone")],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def secret_report(documents: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Classify every candidate credential, replacing its plaintext value with a SHA-256 hash."""
    findings = scan_secrets(
        documents,
        train_secret_filter(labelled_findings, build_word_dictionary(documents)),
    )
    return findings.withColumn("value_sha256", sha2("value", 256)).drop(
        "value", "before", "after"
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines in the corpus, keeping the first occurrence of each."""
    return dedup_lines(_read_texts(spark, data_dir))


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained with a quarter of the corpus ``held_out``."""
    documents = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    profiles = train_language_profiles(documents.filter(~col("held_out")))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packing_report(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each chunk's position in the packed training sequences, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        documents,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def run_sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Run ``packing_report`` on the full corpus."""
    return packing_report(_read_texts(spark, data_dir), tokenizer_file)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and report each document's removed word count and a hash of the space-joined remainder."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    deduplicated = dedup_substrings(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its ``kept`` flag."""
    return evaluate_quality(_read_texts(spark, data_dir)).drop("text")
