import random

import pytest
from placard.ingest.compaction import SNAPSHOT_BAD_RECORDS, compact_backups
from placard.ingest.export import get_ordered_page, paged_export
from placard.schema import INSPECTION_COLUMNS
from placard.sources.inputs import read_inspections
from tests.support.brute_force import parse_csv
from tests.support.compare import assert_rows_equal, run_sql_definition, collect_tuples
from tests.support.rows import (
    HEADER,
    csv_line,
    day,
    make_landing_files_df,
    make_df,
    inspection,
    page,
    session_settings,
)
from tests.support.shuffles import spy_on_writes


def locations(count):
    return [inspection(str(camis)) for camis in range(count)]


def test_compaction_overwrites_only_partitions_for_input_dates(spark, warehouse):
    first_path = "active/2024/10/1/data_0.csv"
    second_path = "active/2024/10/2/data_0.csv"
    compact_backups(
        make_landing_files_df(
            spark,
            {first_path: page(inspection(), "a,b"), second_path: page(inspection())},
        ),
        warehouse,
    )
    report_df = compact_backups(
        make_landing_files_df(spark, {second_path: page("c,d")}), warehouse
    )
    assert_rows_equal(report_df, [(day("2024-10-02"), 1, 0, 1, 0, None)])
    assert_rows_equal(
        spark.read.parquet(warehouse.path(SNAPSHOT_BAD_RECORDS)).select("raw_record"),
        [("a,b",), ("c,d",)],
    )

    compact_backups(
        make_landing_files_df(spark, {first_path: page(inspection())}), warehouse
    )
    assert_rows_equal(
        spark.read.parquet(warehouse.path(SNAPSHOT_BAD_RECORDS)).select("raw_record"),
        [("c,d",)],
    )


def test_export_writes_each_row_once_in_order(spark, odd_dir, tmp_path):
    paged_export(
        read_inspections(spark, odd_dir).repartition(5), tmp_path, page_size=500
    )
    sorted_rows = [
        dict(zip(INSPECTION_COLUMNS, row[2:]))
        for row in sorted(run_sql_definition(odd_dir, "paged_export"))
    ]

    offsets = range(0, len(sorted_rows), 500)
    assert len(offsets) > 2
    assert {path.name for path in tmp_path.glob("*.csv")} == {
        f"data_{offset}.csv" for offset in offsets
    }
    for offset in offsets:
        expected = "\n".join(
            [HEADER, *map(csv_line, sorted_rows[offset : offset + 500])]
        )
        assert parse_csv((tmp_path / f"data_{offset}.csv").read_text()) == parse_csv(
            expected
        )
    with pytest.raises(FileExistsError):
        paged_export(make_df(spark, []), tmp_path)


def test_export_reshuffles_only_pages_spanning_range_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [inspection(f"{camis:04}") for camis in range(2000)]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2k",
    }
    shuffle_metrics = spy_on_writes(monkeypatch, "csv")
    with session_settings(spark, settings | {"parquet.block.size": "1024"}):
        paged_export(make_df(spark, rows[::-1]), tmp_path, page_size=70)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "2k"
    assert len(shuffle_metrics) == 1 and shuffle_metrics[0]["rows"] <= 3 * 70
    for offset in range(0, 2000, 70):
        assert parse_csv((tmp_path / f"data_{offset}.csv").read_text()) == parse_csv(
            page(*rows[offset : offset + 70])
        )


@pytest.mark.parametrize(
    ("offset", "expected"), [(0, [None, "1", "1"]), (3, ["10", "2"]), (5, [])]
)
def test_get_ordered_page_applies_offset_and_limit(spark, offset, expected):
    df = make_df(spark, [inspection(camis) for camis in ["2", "1", None, "10", "1"]])
    assert collect_tuples(get_ordered_page(df, offset, limit=3).select("camis")) == [
        (camis,) for camis in expected
    ]
    assert collect_tuples(get_ordered_page(df, offset, limit=1).select("camis")) == [
        (camis,) for camis in expected[:1]
    ]


def test_page_at_large_offset_matches_export_and_avoids_full_sort(spark, sample_dir):
    page_df = get_ordered_page(
        read_inspections(spark, sample_dir), offset=20_000, limit=500
    )
    exported_rows = sorted(run_sql_definition(sample_dir, "paged_export"))
    assert collect_tuples(page_df) == [
        (row[0], *row[2:]) for row in exported_rows[20_000:20_500]
    ]
    assert spark.read.parquet(*page_df.inputFiles()).count() < len(exported_rows) / 5
