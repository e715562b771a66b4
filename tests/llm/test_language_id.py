import zlib
from collections import Counter

import regex

from placard.llm.language_id import (
    identify_language,
    train_language_profiles,
    select_profile_candidates,
)
from placard.llm.queries import run_language_id
from tests.llm.corpora import documents, read_sample_rows, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_tuples

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "The weather of the north is neither warm nor dry."),
    ("en", "They thought that the other thing was theirs."),
    ("de", "Über die Brücke gehen die Schüler zur Schule."),
    ("ru", "Это простой пример текста на русском языке."),
    ("ko", "이것은 한국어 문장 예시입니다"),
    (None, "zzz zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def build_ngram_profile(text, size):
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[pos : pos + n]
        for word in padded
        for n in (1, 2, 3, 4)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_language(text, size):
    doc_profile = build_ngram_profile(text or "", size)
    distances = []
    for language in ("de", "en", "ko", "ru"):
        lang_profile = build_ngram_profile(
            " ".join(example for label, example in EXAMPLES if label == language), size
        )
        rank_diffs = [
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        ]
        distances.append((sum(rank_diffs), language))
    distance, language = min(distances)
    return (
        (language, 1 - distance / (size * len(doc_profile)))
        if doc_profile
        else ("und", 0.0)
    )


def test_predictions_match_reference_out_of_place_distance(spark):
    texts = [
        "THE other NORTH",
        "die Schüler",
        "пример",
        "한국어",
        "q",
        "zzz",
        None,
        "",
        "12 ² 😀 _",
        "the",
        "the",
    ]
    texts.append("the " * 60_000 + "Schüler über die Brücke " * 30_000)
    corpus = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "score", "lang"
    )
    predictions = identify_language(
        corpus,
        train_language_profiles(documents(spark, EXAMPLES, LABELLED_SCHEMA), size=50),
    )
    assert_rows_equal(
        predictions.select("text", "lang_pred", "score"),
        [(text, *find_nearest_language(text, 50)) for text in texts],
    )
    assert [find_nearest_language(text, 50)[0] for text in texts[:5] + texts[-1:]] == [
        "en",
        "de",
        "ru",
        "ko",
        "de",
        "de",
    ]


def test_prunes_profile_candidates_even_when_most_ngram_counts_tie(spark):
    en_counts = [("en", ngram, 1 + (ngram % 1000 == 0)) for ngram in range(20_000)]
    de_counts = [("de", ngram, 7) for ngram in range(5)]
    candidates = set(
        collect_tuples(
            select_profile_candidates(
                documents(
                    spark, en_counts + de_counts, "lang string, gram long, n long"
                ),
                50,
            )
        )
    )
    assert candidates >= {
        *sorted(en_counts, key=lambda row: (-row[2], row[1]))[:50],
        *de_counts,
    }
    assert len(candidates) < 120


def test_supports_non_bmp_letters(spark):
    profiles = train_language_profiles(
        documents(spark, [("got", "𐌲𐌿𐍄𐌹𐍃𐌺"), ("en", "gothic")], LABELLED_SCHEMA)
    )
    assert identify_language(documents(spark, [(1, "𐌲𐌿𐍄𐌹𐍃𐌺")]), profiles).first()[
        2:
    ] == ("got", 1.0)


def test_handles_empty_inputs(spark):
    profiles = train_language_profiles(documents(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        identify_language(documents(spark, [(1, "words")]), profiles)
    ) == [(1, "words", "und", 0.0)]
    assert collect_tuples(identify_language(documents(spark, []), profiles)) == []


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, columns=("doc_id", "lang")))
    report = run_language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert len(report) == len(labels) and sum(correct) > 0.97 * len(correct)
