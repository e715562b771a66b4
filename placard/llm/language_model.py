"""Document likelihood scoring with a language model trained on the corpus.

See ``maxent`` for the model. Training counts the full vocabulary and then makes one pass over the texts. Each task
takes gradient steps on its partition, and the weight deltas are averaged by a shuffle-based tree aggregation
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).

The weights have a fixed size, and only a bounded number of frequent words is broadcast with them. All other word
counts are joined from a table, so no word is ever treated as out-of-vocabulary to save memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from placard.llm.batches import (
    counts_to_offsets,
    make_text_udf,
    segment_sums,
    share,
    struct_array,
    iter_text_chunks,
)
from placard.llm.corpus import filter_heavy_hitters, text_or_empty, with_struct_fields
from placard.llm.maxent import (
    Architecture,
    FactoredSoftmax,
    Tokens,
    history_features,
    tokenize,
)
from placard.runtime.scratch import delete_materialized, materialize

_CHUNK_BYTES = 1 << 21
# Blocks are hash-partitioned across the averaging tasks. Each task needs many blocks to avoid skew.
_ROWS_PER_BLOCK = 1 << 7
_BLOCKS_PER_TASK = 32
_FAN_IN = 256
# A task emits a delta for every weight row it updates, so it should process several tokens per row.
_TOKENS_PER_ROW = 4
_WEIGHT_DELTAS_SCHEMA = "block long, uses binary, change binary"
_PARTIAL_SUMS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_cells double, rare array<long>"
)


class Lexicon(NamedTuple):
    """Frequent words sorted by key, with their counts and cells, and the smoothed unigram ``mass`` of every cell."""

    keys: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    mass: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's cell and count. The count is 0 for tokens that are not in the lexicon."""
        counts = np.zeros(len(tokens.keys), np.int64)
        cells = tokens.shared_cells.copy()
        if len(self.keys):
            positions = np.searchsorted(self.keys[:-1], tokens.keys)
            found = self.keys[positions] == tokens.keys
            counts[found], cells[found] = (
                self.counts[positions[found]],
                self.cells[positions[found]],
            )
        return cells[tokens.numbers], counts[tokens.numbers]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a materialized table of each word's 64-bit ``key`` and its ``count``."""

    architecture: Architecture
    lexicon: Lexicon
    weights: np.ndarray
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], architecture: Architecture
) -> Iterator[Tokens]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield tokenize(texts, architecture)


def _count_vocabulary(texts: DataFrame, architecture: Architecture) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_chunks(batches, architecture):
            yield pa.record_batch(
                [tokens.keys, tokens.shared_cells, np.bincount(tokens.numbers)],
                ["key", "cell", "n"],
            )

    partial_counts = texts.mapInArrow(count_partition, "key long, cell long, n long")
    return materialize(
        partial_counts.groupBy("key", "cell").agg(F.sum("n").alias("count"))
    )


def _build_lexicon(
    frequent_words: pa.Table, cell_totals: pa.Table, architecture: Architecture
) -> Lexicon:
    """Build the lexicon with add-one smoothing, reserving one count in each shared cell for unseen words."""
    mass = np.zeros(architecture.width**2)
    mass[architecture.own_cells :] = 1
    mass[cell_totals["cell"].to_numpy()] += (
        cell_totals["tokens"].to_numpy() + cell_totals["words"].to_numpy()
    )

    keys, cells, counts = (
        column.to_numpy().copy() for column in frequent_words.sort_by("key").columns
    )
    top_indices = np.argsort(-counts, kind="stable")[: architecture.own_cells]
    np.subtract.at(mass, cells[top_indices], counts[top_indices] + 1)
    cells[top_indices], mass[: len(top_indices)] = (
        np.arange(len(top_indices)),
        counts[top_indices] + 1,
    )
    return Lexicon(keys, counts, cells, mass)


def _serialize_weight_deltas(
    deltas: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    rows = [
        {
            "block": block,
            "uses": use_counts.tobytes(),
            "change": delta.astype(np.float16).tobytes(),
        }
        for block, use_counts, delta in deltas
        if use_counts.any()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _deserialize_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, use_counts, delta in zip(*batch.columns):
            use_counts = np.frombuffer(use_counts.as_buffer(), np.float32)[:, None]
            yield block.as_py(), use_counts, np.frombuffer(
                delta.as_buffer(), np.float16
            ).reshape(len(use_counts), -1)


def _train_partition(
    batches: Iterator[pa.RecordBatch], state: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield each block's weight deltas and per-row use counts."""
    architecture, lexicon, weights = state.value
    # A plain copy would keep the unpickled dtype object, which makes np.add.at at least ten times slower.
    softmax = FactoredSoftmax(architecture, weights.astype(np.float32), lexicon.mass)
    for tokens in _iter_token_chunks(batches, architecture):
        cells, _ = lexicon.look_up(tokens)
        softmax.learn(
            history_features(tokens.keys[tokens.numbers], tokens.counts, architecture),
            cells,
        )
    blocks = (
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, len(weights), _ROWS_PER_BLOCK)
    )
    yield from _serialize_weight_deltas(
        (b.start, softmax.uses[b], softmax.weights[b] - weights[b]) for b in blocks
    )


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each row's deltas, weighted by use count. Memory usage is bounded by the size of the weights."""
    sums: dict[int, tuple] = {}
    for block, use_counts, delta in _deserialize_weight_deltas(batches):
        total_uses, weighted_sum = sums.get(block, (0, 0))
        sums[block] = total_uses + use_counts, weighted_sum + use_counts * delta
    yield from _serialize_weight_deltas(
        (block, uses, total / np.maximum(uses, 1))
        for block, (uses, total) in sums.items()
    )


def _train_on(
    texts: DataFrame, architecture: Architecture, lexicon: Lexicon, weights: np.ndarray
) -> None:
    """Train on each partition of ``texts`` and add the averaged deltas to ``weights`` in place."""
    state = share(texts.sparkSession, (architecture, lexicon, weights))
    deltas = texts.mapInArrow(
        partial(_train_partition, state=state), _WEIGHT_DELTAS_SCHEMA
    )
    n_tasks = -(-len(weights) // (_ROWS_PER_BLOCK * _BLOCKS_PER_TASK))
    n_replicas = texts.rdd.getNumPartitions()
    while n_replicas > 1:
        n_replicas = -(-n_replicas // _FAN_IN)
        salted = deltas.withColumn("lane", spark_partition_id() % n_replicas)
        deltas = (
            salted.repartition(n_tasks * n_replicas, "block", "lane")
            .drop("lane")
            .mapInArrow(_average_weight_deltas, _WEIGHT_DELTAS_SCHEMA)
        )

    averaged_deltas = materialize(deltas)
    state.destroy()
    for start, _, delta_bytes in averaged_deltas.toLocalIterator():
        delta = np.frombuffer(delta_bytes, np.float16).reshape(-1, architecture.width)
        weights[start : start + len(delta)] += delta
    delete_materialized(averaged_deltas)


def train_language_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    syncs: int = 2,
    broadcast_words: int = 1 << 22,
) -> LanguageModel:
    """Train a model on the ``text`` of every row, including duplicates.

    The texts are hashed into ``syncs`` shards, and the weights are averaged after each shard. At most
    ``broadcast_words`` word counts are broadcast. A null or empty text is treated as a single end token, and an
    empty DataFrame produces an empty vocabulary.
    """
    texts = documents.select("text")
    vocabulary = _count_vocabulary(texts, architecture)
    cell_totals = (
        vocabulary.groupBy("cell")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    n_tokens, vocab_size = (
        int(cell_totals[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    lexicon = _build_lexicon(
        filter_heavy_hitters(vocabulary, broadcast_words).toArrow(),
        cell_totals,
        architecture,
    )

    weights = np.zeros((architecture.rows, architecture.width), np.float32)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    for shard in range(syncs):
        n_partitions = max(
            parallelism, n_tokens // (syncs * _TOKENS_PER_ROW * architecture.rows)
        )
        in_shard = pmod(xxhash64("text"), lit(syncs)) == shard
        _train_on(
            texts.filter(in_shard).coalesce(n_partitions),
            architecture,
            lexicon,
            weights,
        )
    return LanguageModel(
        architecture, lexicon, weights, vocabulary, n_tokens, vocab_size
    )


def _compute_partial_sums(texts: list[bytes], state: Broadcast) -> pa.StructArray:
    """Compute each text's score terms, except the counts of its ``rare`` words, which are not in the lexicon."""
    architecture, lexicon, weights = state.value
    tokens = tokenize(texts, architecture)
    cells, counts = lexicon.look_up(tokens)
    features = history_features(
        tokens.keys[tokens.numbers], tokens.counts, architecture
    )
    log_probs = FactoredSoftmax(architecture, weights, lexicon.mass).log_probabilities(
        features, cells
    ) / np.log(10)
    n_known = segment_sums(counts > 0, tokens.counts).astype(np.int64)
    return struct_array(
        n_tokens=tokens.counts,
        n_known=n_known,
        log_counts=segment_sums(np.log10(counts + 1), tokens.counts),
        log_cells=segment_sums(
            log_probs - np.log10(lexicon.mass[cells]), tokens.counts
        ),
        rare=pa.ListArray.from_arrays(
            counts_to_offsets(tokens.counts - n_known),
            tokens.keys[tokens.numbers[counts == 0]],
        ),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``text`` with its ``score``: the log10 probability of its words and end token.

    Also adds per-token ``perplexity``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the
    log10 probability under a unigram model with add-one smoothing. An out-of-vocabulary word is scored as its cell's
    unknown token. A null or empty text is treated as a single end token. Scores depend only on the text, not the id.
    """
    state = share(
        documents.sparkSession, (model.architecture, model.lexicon, model.weights)
    )
    sums = make_text_udf(
        partial(_compute_partial_sums, state=state), _PARTIAL_SUMS_SCHEMA, _CHUNK_BYTES
    )(text_or_empty())
    without_text = struct("*").withField("text", lit(0)).alias("row")
    partials = materialize(
        documents.select(
            without_text, sums.alias("s"), monotonically_increasing_id().alias("id")
        )
    )

    rare_by_doc = (
        partials.select("id", explode("s.rare").alias("key"))
        .join(model.vocabulary, "key")
        .groupBy("id")
    )
    rare_sums = rare_by_doc.agg(
        count("*").alias("n_rare"), F.sum(F.log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("s.log_counts") + coalesce("log_rare", lit(0.0))
    n_tokens = col("s.n_tokens")
    score = log_counts + col("s.log_cells")
    scores = struct(
        n_tokens.alias("n_tokens"),
        (col("s.n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (
            log_counts
            - n_tokens * log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
    scored = (
        partials.join(rare_sums, "id", "left")
        .select(col("row").withField("text", scores).alias("row"))
        .select("row.*")
    )
    return with_struct_fields(scored, col("text")).drop("text")
