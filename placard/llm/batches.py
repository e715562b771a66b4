"""Helpers for operators that process batches of texts with NumPy inside a task.

Texts are handled as UTF-8 bytes, so ``split`` splits only on the ASCII whitespace that delimits words, and
``lower`` affects only A to Z.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# At this chunk size, intermediate arrays take tens of megabytes and mostly stay in the CPU cache.
CHUNK_BYTES = 1 << 19


class _SelfContainedCallable:
    """Pickle wrapper that keeps array buffers out of band to avoid an extra copy on the driver and workers."""

    def __init__(self, value: object):
        self._arrays: list[pickle.PickleBuffer] = []
        self._pickled = cloudpickle.dumps(value, buffer_callback=self._arrays.append)

    def __reduce__(self) -> tuple:
        return partial(pickle.loads, buffers=self._arrays), (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its classes. Each Python worker loads it only once."""
    return spark.sparkContext.broadcast(_SelfContainedCallable(model))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_row, chunk)`` for chunks of about ``chunk_bytes``. Texts are never split; nulls become empty."""
    start_row, chunk, size = 0, [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield start_row, chunk
            start_row = start_row + len(chunk)
            chunk = []
            size = 0
    if chunk:
        yield start_row, chunk


def make_text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a chunk."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply, result_type)


def struct_array(**fields: Sequence) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return a flat array of words and the word count of each text."""
    trimmed = pa.array(
        [text.strip() or None for text in texts], pa.large_binary()
    ).view(pa.large_string())
    words = pc.ascii_split_whitespace(trimmed)
    counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return words.flatten().view(pa.large_binary()).dictionary_encode(), counts


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each byte string, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return distinct_hashes[encoded.indices.to_numpy()]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash in place of each word."""
    words, counts = split_words(texts)
    return hash_values(words), counts


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair, using the SplitMix64 constants."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths, returning floats."""
    return np.bincount(
        np.repeat(np.arange(len(counts)), counts), values, len(counts)
    ).astype(np.float64)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair from ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
