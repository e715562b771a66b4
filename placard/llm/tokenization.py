"""Tokenize documents and split the token ids into chunks."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from placard.llm.batches import (
    expand_ranges,
    counts_to_offsets,
    share,
    iter_text_chunks,
)
from placard.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 48
_WORDS_PER_CALL = 64
_SPACE_PREFIXED_WORD = re.compile(r" \w")
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_PRINTABLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _build_byte_mask(
    bytes(byte for byte in range(0x80) if chr(byte).isalnum())
)
# In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
_STARTS_NON_SPACE = _PRINTABLE | _build_byte_mask(
    bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))
)


def default_tokenizer_file() -> str:
    """Return the path to the 50,257-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical token ids but only tokenizes cache misses.

    Regardless of context, a byte-level tokenizer starts a new token at the space before a word, at whitespace
    after a word and at punctuation after a letter. Texts are split at these boundaries and the fragments looked up
    in a bounded cache. Other tokenizers receive whole texts. Special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache: dict[bytes, bytes] = {}
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_at_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each token in bytes. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self._tokenizer.get_vocab_size())
            ]
        )

    def _fragment_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words and len(data) > 1:
            is_printable = _PRINTABLE.take(data)
            is_alphanumeric = _ALPHANUMERIC.take(data)
            is_space = data == ord(" ")
            is_boundary[:-2] = is_space[:-1] & _STARTS_NON_SPACE.take(data[1:])
            # A trailing space must not be treated as the prefix of the next text's first word.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= (
                is_printable[:-1] & (is_space | (data == ord("\n")))[1:]
            )
            is_boundary[1:-1] |= (
                is_alphanumeric[:-1] & (is_printable & ~is_alphanumeric)[1:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, fragments: list[bytes]) -> Iterable[bytes]:
        words = [fragment.decode(errors="replace") for fragment in fragments]
        if not self._cuts_at_words:
            return [self._ids([word]).tobytes() for word in words]
        # Per-call overhead is as high as tokenizing a word, so concatenate words and split the ids by byte length.
        batch_starts = [
            i
            for i, word in enumerate(words)
            if not (i % _WORDS_PER_CALL and _SPACE_PREFIXED_WORD.match(word))
        ]
        token_ids = self._ids(
            [
                "".join(words[start:end])
                for start, end in pairwise([*batch_starts, len(words)])
            ]
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]),
            counts_to_offsets([len(word.encode()) for word in words]),
        )
        return _to_binary_array(token_ids, token_offsets * ID_TYPE.itemsize).to_numpy(
            False
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )

    def _look_up(self, fragments: np.ndarray) -> list[bytes]:
        encoded_fragments = list(map(self._cache.get, fragments))
        miss_indices = [
            i for i, token_ids in enumerate(encoded_fragments) if token_ids is None
        ]
        if len(self._cache) >= _MAX_CACHED_FRAGMENTS:
            # Evict the newer half of the cache, since frequent words tend to be inserted early.
            self._cache = dict(islice(self._cache.items(), _MAX_CACHED_FRAGMENTS // 2))
        for i, token_ids in zip(
            miss_indices, self._tokenize(fragments[miss_indices].tolist())
        ):
            encoded_fragments[i] = token_ids
            if len(fragments[i]) <= _MAX_CACHED_FRAGMENT_BYTES:
                self._cache[fragments[i]] = token_ids
        return encoded_fragments

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets(np.fromiter(map(len, texts), np.int64))
        fragment_offsets = self._fragment_offsets(
            np.frombuffer(data, np.uint8), text_offsets
        )
        fragments = _to_binary_array(data, fragment_offsets).dictionary_encode()
        encoded_fragments = self._look_up(fragments.dictionary.to_numpy(False))
        token_counts = (
            np.fromiter(map(len, encoded_fragments), np.int64) // ID_TYPE.itemsize
        )
        indices = fragments.indices.to_numpy()
        token_ids = np.frombuffer(b"".join(encoded_fragments), ID_TYPE)[
            expand_ranges(
                counts_to_offsets(token_counts)[indices], token_counts[indices]
            )
        ]
        return token_ids, np.diff(
            counts_to_offsets(token_counts[indices])[
                np.searchsorted(fragment_offsets, text_offsets)
            ]
        )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    chunk_token_ids = _to_binary_array(
        token_ids, counts_to_offsets(lengths * ID_TYPE.itemsize)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        ends - lengths,
        lengths,
        chunk_token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``max_length``.
    Null or empty text yields one chunk containing just ``end_id``. Every row is processed, including duplicates
    and rows with a null id. The tokenizer file is read in the calling process and sent to the executors.
    """
    encoder = share(
        documents.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_chunks(batch["text"]):
                token_ids, token_counts = encoder.value.encode(texts)
                terminated_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_offset:],
                    terminated_ids,
                    token_counts + 1,
                    max_length,
                )

    texts = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)
