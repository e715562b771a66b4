import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placard.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from placard.llm.queries import run_sequence_packing
from placard.llm.tokenization import (
    CachingEncoder,
    default_tokenizer_file,
    tokenize_and_chunk,
)
from tests.llm import definitions
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_tuples

EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,'\"-_1²aZé語я😀\x00\x7f"
]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    path = Path(default_tokenizer_file()).with_name(name)
    encoder = CachingEncoder(path.read_text())
    reference_encode = load_reference_tokenizer(path)

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(reference_encode, texts))

    assert_token_ids_match()


def test_best_two_fit_replaces_smallest_piece_with_better_fitting_pair():
    assert list(best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 3, 3], 1),
    ]
    assert list(best_two_fit({6: 10**15, 2: 2 * 10**15}, 10)) == [([6, 2, 2], 10**15)]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 9)))
def test_histogram_packing_matches_per_piece_reference(histogram):
    bins = [
        lengths
        for lengths, repeats in best_two_fit(histogram, 20)
        for _ in range(repeats)
    ]
    assert bins == definitions.best_two_fit(Counter(histogram).elements(), 20)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *edge_case_rows(),
        (1, "a" + " a" * 14),
        (2, "a" + " a" * 15),
        (3, random_text(1, 100_000)),
    ]
    corpus = with_clashing_columns(documents(spark, rows), "length", "ids")
    pieces = with_clashing_columns(
        tokenize_and_chunk(corpus, default_tokenizer_file(), 16, end_id=2),
        "offset",
        "rank",
    )
    packed_df = pack_pieces(pieces, 16)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in collect_tuples(assemble_sequences(packed_df))
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 16
    )

    placements = collect_tuples(
        packed_df.select("doc_id", "piece", "start", "sequence_id", "offset", "length")
    )
    actual = [
        (*piece, sequences[sequence_id][offset : offset + length].tolist())
        for *piece, sequence_id, offset, length in placements
    ]
    reference_encode = load_reference_tokenizer(default_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*reference_encode(text), 2]
        ends = sorted(range(len(ids), 0, -16))
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    assert_rows_equal(actual, expected)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        collect_tuples(
            pack_pieces(
                tokenize_and_chunk(
                    documents(spark, []), default_tokenizer_file(), 16, 2
                ),
                16,
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(documents(spark, [(None,), (0,), (17,), (16,)], "length long"), 16)


def test_packs_sample_corpus_contiguously_with_high_utilization(spark, sample_dir):
    pieces = run_sequence_packing(spark, sample_dir).collect()
    reference_encode = load_reference_tokenizer(default_tokenizer_file())
    token_ids = {
        doc_id: np.array([*reference_encode(text), 2], "<u4")
        for doc_id, text in read_sample_rows(sample_dir)
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 1024
