import corpus_pipeline
from placard.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from placard.runtime.scratch import materialize
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_tuples

FOOTER = "\nall rights\nare reserved\nby someone"
BENCHMARK_ITEM = random_text(1, 30)
TEXTS = [
    (1, random_text(11, 60) + FOOTER),
    (2, random_text(12, 60) + FOOTER),
    (3, "too short"),
    (4, "spam and eggs " * 40),
    (5, None),
    (6, random_text(11, 60) + FOOTER),
    (7, random_text(12, 60).upper()),
    (8, f"{random_text(13, 60)} {BENCHMARK_ITEM}"),
    (9, random_text(14, 60)),
    (9, random_text(14, 60)),
    (None, random_text(15, 50_000)),
]


def write_inputs(spark, input_dir, texts):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(input_dir / "documents.parquet")
    )
    documents(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    input_dir = write_inputs(spark, tmp_path, TEXTS)
    docs = input_df = with_clashing_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "kept", "length"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_df.dtypes
            and docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()
        )
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs[name] = docs

    def collect_doc_ids(name):
        return sorted(
            doc_id or 0
            for (doc_id,) in collect_tuples(stage_outputs[name].select("doc_id"))
        )

    assert collect_doc_ids("quality_rules") == [0, 1, 2, 6, 7, 8, 9, 9]
    assert collect_doc_ids("line_dedup") == [0, 1, 2, 7, 8, 9, 9]
    assert collect_doc_ids("simhash_near_dedup") == [0, 1, 2, 8, 9]
    assert_rows_equal(
        stage_outputs["benchmark_decontamination"].select("doc_id", "text"),
        [TEXTS[0], (2, random_text(12, 60)), *TEXTS[-2:]],
    )
    assert set(collect_doc_ids("best_fit_packing")) == {0, 1, 2, 9}


def test_line_dedup_keeps_shared_paragraph_only_in_first_document(spark, tmp_path):
    paragraph = random_text(20, 60)
    line_pair = f"{random_text(21, 30)}\n{random_text(22, 30)}"
    first_text = f"{paragraph}\n{random_text(23, 60)}\n{line_pair}"
    texts = [
        first_text,
        f"{random_text(24, 60)}\n{paragraph}",
        f"{line_pair}\n{random_text(25, 60)}",
        paragraph,
    ]

    def build_rows(texts):
        return [
            (doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)
        ]

    deduped_df = corpus_pipeline.line_dedup(
        spark, documents(spark, build_rows(texts), DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(
        deduped_df, build_rows([first_text, random_text(24, 60), random_text(25, 60)])
    )


def test_fully_filtered_corpus_returns_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, TEXTS[2:5]))
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_tuples(pieces) == []
