"""Scan a corpus for leaked credentials.

High-recall patterns generate candidates, most of which are checksums, placeholders or long words. A random forest
trained on labelled findings filters out these false positives. Scanning requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placard.llm.batches import split_words, iter_text_chunks
from placard.llm.classifiers import bounded_sample
from placard.llm.corpus import filter_heavy_hitters
from placard.llm.secret_findings import (
    PLACEHOLDER_WORDS,
    RULES,
    WORD_LENGTHS,
    features,
    find_secret_candidates,
)
from placard.runtime.scratch import delete_materialized, materialize

_FINDINGS_PER_BATCH = 4096
_FINDING_SCHEMA = (
    "doc_id long, path string, rule string, start long, end long, value string, before string, after string, "
    "features array<double>"
)


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]


def _count_plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_pattern = f"^[a-z]{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}$"
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], 1 << 22):
            words, _ = split_words(texts)
            is_plain = pc.match_substring_regex(words.dictionary, word_pattern)
            counts = pa.array(np.bincount(words.indices.to_numpy())).filter(is_plain)
            yield pa.record_batch(
                [words.dictionary.filter(is_plain).cast(pa.string()), counts],
                ["word", "n"],
            )


def build_word_dictionary(
    documents: DataFrame, max_words: int = 100_000
) -> frozenset[str]:
    """Return the corpus's lowercase alphabetic words with a relative frequency of at least ``1 / max_words``."""
    partial_counts = documents.select("text").mapInArrow(
        _count_plain_words, "word string, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("count")))
    words = frozenset(
        filter_heavy_hitters(counts, max_words).toArrow()["word"].to_pylist()
    )
    delete_materialized(counts)
    return words


def train_secret_filter(
    findings: DataFrame,
    words: Iterable[str] = (),
    max_findings: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretFilter:
    """Train on findings with ``value``, ``path``, ``before`` and ``after`` columns and an ``is_secret`` label.

    ``scan_secrets`` returns these columns, so corrected results can be used for retraining. At most ``max_findings``
    distinct findings are used. Unlabelled findings are ignored, and other nulls are treated as empty strings. The
    dictionary is the union of ``words`` and ``PLACEHOLDER_WORDS``.
    """
    dictionary = PLACEHOLDER_WORDS.union(words)
    labelled = findings.select(
        "value",
        "path",
        "before",
        "after",
        col("is_secret").cast("double").alias("label"),
    )
    sample = bounded_sample(labelled.dropna(subset="label"), max_findings)
    if sample.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false alarms")

    @arrow_udf("array<double>")
    def featurize(rows: pa.Array) -> pa.Array:
        return pa.array(
            [features(row, dictionary) for row in rows.to_pylist()],
            pa.list_(pa.float64()),
        )

    train_df = materialize(
        sample.select(
            "label", array_to_vector(featurize(struct("*"))).alias("features")
        )
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=1
    )
    secret_filter = SecretFilter(forest.fit(train_df), dictionary)
    delete_materialized(sample, train_df)
    return secret_filter


def _iter_findings(batch: pa.RecordBatch, dictionary: frozenset[str]) -> Iterator[dict]:
    # Prefilter with RE2, which skips the many texts without candidates much faster than Python's re module.
    for row in batch.filter(
        pc.match_substring_regex(batch["text"], "|".join(RULES.values()))
    ).to_struct_array():
        for candidate in find_secret_candidates(
            row["text"].as_buffer().to_pybytes().decode(errors="replace")
        ):
            finding = {
                "doc_id": row["doc_id"].as_py(),
                "path": row["path"].as_py(),
                **candidate,
            }
            yield finding | {"features": features(finding, dictionary)}


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, with its predicted ``probability`` and an ``is_secret`` flag.

    The other columns are ``doc_id``, ``path``, the matching ``rule``, ``start`` and exclusive ``end`` offsets in code
    points, and the ``value`` with its ``before`` and ``after`` context. The last three contain plaintext credentials,
    so drop them before sharing the result. Null or empty text yields no candidates, and a null path is treated as
    empty. Every row is scanned, including duplicates and rows with a null id. Other input columns are ignored.
    """
    broadcast_dictionary = documents.sparkSession.sparkContext.broadcast(
        secret_filter.dictionary
    )
    schema = to_arrow_schema(StructType.fromDDL(_FINDING_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = _iter_findings(batch, broadcast_dictionary.value)
            while rows := list(islice(findings, _FINDINGS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = documents.select(
        "doc_id", col(path_column).cast("string").alias("path"), "text"
    )
    candidates = texts.mapInArrow(scan_partition, _FINDING_SCHEMA).withColumn(
        "features", array_to_vector("features")
    )
    scored = secret_filter.forest.transform(candidates).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    return scored.select(
        *schema.names[:-1],
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )
