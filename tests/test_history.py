import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from placard.history.citations import citation_history, history_merge, diff_snapshots
from placard.history.dimensions import (
    CITATIONS,
    build_history_warehouse,
    join_visits_to_versions,
)
from placard.history.grades import (
    BORO_TOP_BY_DATE,
    backfill_boro_top,
    get_boro_rank_changes,
    current_grades,
    latest_grade_upsert,
)
from placard.history.locations import location_churn, location_versions
from placard.history.timeline import Timeline
from placard.schema import SNAPSHOT_SCHEMA
from placard.sources.inputs import read_input
from placard.sources.snapshots import (
    read_snapshots,
    list_snapshot_dates,
    filter_snapshots_by_date,
    filter_snapshots_by_zone,
    write_snapshot,
    write_snapshots,
)
from tests.support.compare import (
    assert_rows_equal,
    run_sql_definition,
    get_executed_plan,
)
from tests.support.rows import (
    day,
    make_df,
    inspection,
    session_settings,
    make_snapshot_rows,
)
from tests.support.shuffles import spy_on_writes

DATES = ["2024-01-01", "2024-01-02", "2024-03-01", "2024-07-07"]
FIRST, SECOND, THIRD, FOURTH = map(day, DATES)


def archive(spark, *snapshots):
    return make_df(
        spark,
        [
            row
            for date, rows in zip(DATES, snapshots)
            for row in make_snapshot_rows(date, *rows)
        ],
        SNAPSHOT_SCHEMA,
    )


def test_rewriting_snapshot_overwrites_only_its_partition(spark, tmp_path):
    for date, camis in [
        (SECOND, "first try"),
        (FIRST, "older"),
        (SECOND, "second try"),
    ]:
        write_snapshot(make_df(spark, [inspection(camis)]), tmp_path, date)
    snapshots_df = read_snapshots(spark, tmp_path)
    assert_rows_equal(
        filter_snapshots_by_zone(snapshots_df, "active").select("camis"),
        [("second try",)],
    )
    assert_rows_equal(
        filter_snapshots_by_zone(snapshots_df, "backup").select("camis"), [("older",)]
    )
    assert "PartitionFilters: [isnotnull(snapshot_date" in get_executed_plan(
        filter_snapshots_by_zone(snapshots_df)
    )
    with pytest.raises(ValueError, match="zone"):
        filter_snapshots_by_zone(snapshots_df, "attic")


def test_diff_snapshots_reports_only_citation_content_changes(spark):
    unchanged, corrected, removed = (
        inspection(violation_code=code) for code in (None, "02B", "10F")
    )
    next_snapshot = [
        unchanged,
        unchanged | {"dba": "RENAMED"},
        corrected | {"score": 9},
        inspection(violation_code="08A"),
    ]
    changes_df = diff_snapshots(
        archive(spark, [unchanged, corrected, removed], next_snapshot)
    ).select("violation_code", "change")
    assert_rows_equal(
        changes_df, [("02B", "changed"), ("10F", "removed"), ("08A", "added")]
    )
    assert not re.search(
        "Exchange .*violation_description", get_executed_plan(changes_df)
    )


def test_location_history_tracks_removal_return_and_reverted_name(spark):
    alpha = inspection(dba="ALPHA")
    beta = inspection(dba="BETA")
    placeholder = inspection(None)
    snapshots_df = archive(spark, [alpha], [beta], [placeholder], [alpha])
    assert_rows_equal(
        location_churn(snapshots_df),
        [(THIRD, "1", "gone", "BETA"), (FOURTH, "1", "returned", "ALPHA")],
    )
    assert_rows_equal(
        location_versions(snapshots_df).select(
            "version", "dba", "valid_from", "valid_to"
        ),
        [
            (1, "ALPHA", FIRST, SECOND),
            (2, "BETA", SECOND, FOURTH),
            (3, "ALPHA", FOURTH, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(history_merge, citation_history), (latest_grade_upsert, current_grades)],
)
def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, odd_dir, warehouse, job, table
):
    snapshots_df = read_input(spark, odd_dir, "inspection_snapshots")
    for date in list_snapshot_dates(snapshots_df):
        job(filter_snapshots_by_date(snapshots_df, date), warehouse)
        job(filter_snapshots_by_date(snapshots_df, date), warehouse)
    assert_rows_equal(
        table(warehouse).read(), run_sql_definition(odd_dir, job.__name__)
    )


def test_upsert_writes_only_changed_rows(spark, warehouse):
    unchanged = [inspection(str(camis)) for camis in range(2, 20)]
    earlier = inspection(when="2022-05-05", grade="B")
    removed = inspection(when="2023-05-05")
    table = latest_grade_upsert(
        archive(spark, [*unchanged, earlier, removed], [*unchanged[1:], earlier]),
        warehouse,
    )

    assert_rows_equal(
        table.read().filter("camis IN ('1', '2')"),
        [("1", day("2022-05-05"), "B", 10, 1, SECOND)],
    )
    latest_changes_df = spark.read.parquet(
        warehouse.table("current_grades").folders()[-1]
    )
    assert_rows_equal(
        latest_changes_df.select("camis", "deleted"), [("1", False), ("2", True)]
    )


def test_single_date_backfill_leaves_other_partitions_untouched(spark, warehouse):
    snapshots_df = archive(spark, [inspection(violation_code="02B")], [inspection()])
    backfill_boro_top(snapshots_df, warehouse)
    second_partition_dir = Path(
        warehouse.path(BORO_TOP_BY_DATE), f"snapshot_date={SECOND}"
    )
    files_before = sorted(second_partition_dir.iterdir())

    backfill_boro_top(archive(spark, [inspection()]), warehouse)
    assert sorted(second_partition_dir.iterdir()) == files_before
    rank_changes_df = get_boro_rank_changes(warehouse, Timeline.of(snapshots_df))
    assert_rows_equal(
        rank_changes_df,
        [(FIRST, None, "04L", 1, 1, None), (SECOND, None, "04L", 1, 1, 1)],
    )


def test_overwriting_partition_with_empty_result_removes_stale_rows(
    spark, warehouse, tmp_path
):
    snapshots_df = archive(spark, [inspection()], [inspection()])
    backfill_boro_top(snapshots_df, warehouse)
    backfill_boro_top(archive(spark, [inspection(grade=None)]), warehouse)
    assert_rows_equal(
        get_boro_rank_changes(warehouse, Timeline.of(snapshots_df)),
        [(SECOND, None, "04L", 1, 1, None)],
    )

    for date, rows in [
        (FIRST, [inspection("kept")]),
        (SECOND, [inspection("stale")]),
        (SECOND, []),
    ]:
        write_snapshot(make_df(spark, rows), tmp_path / "archive", date)
    assert_rows_equal(
        read_snapshots(spark, tmp_path / "archive").select("camis"), [("kept",)]
    )


def test_snapshots_can_be_merged_in_any_order(spark, odd_dir, warehouse):
    snapshots_df = read_input(spark, odd_dir, "inspection_snapshots")
    oldest_date, *later_dates = list_snapshot_dates(snapshots_df)
    for date in [later_dates.pop(), oldest_date, *reversed(later_dates), oldest_date]:
        history_merge(filter_snapshots_by_date(snapshots_df, date), warehouse)
    assert_rows_equal(
        citation_history(warehouse).read(), run_sql_definition(odd_dir, "history_merge")
    )


def test_historical_visits_keep_old_name_after_location_rename(spark, warehouse):
    removed = inspection(when="2022-02-02", dba="OLD")
    corrected = inspection(when="2023-03-03", dba="OLD")
    renamed = [
        corrected | {"dba": "NEW", "score": 7, "violation_code": None},
        inspection(when=DATES[1], dba="NEW"),
    ]
    for _ in range(2):
        build_history_warehouse(
            archive(spark, [removed, corrected], renamed), warehouse
        )
    assert_rows_equal(
        join_visits_to_versions(warehouse).select(
            "visit_day", "dba", "score", "code_count", "last_seen"
        ),
        [
            (day("2022-02-02"), "OLD", 10, 1, FIRST),
            (day("2023-03-03"), "OLD", 7, 0, SECOND),
            (SECOND, "NEW", 10, 1, SECOND),
        ],
    )
    assert warehouse.read(CITATIONS).count() == 2


@pytest.mark.parametrize("dates", [8, 30])
def test_write_snapshots_allows_enough_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch, dates
):
    base_rows = [inspection(str(camis)) for camis in range(5)]
    rows = [
        row
        for index in range(dates)
        for row in make_snapshot_rows(f"2024-01-{index + 1:02}", *base_rows)
    ]
    snapshots_df = make_df(spark, rows, SNAPSHOT_SCHEMA).coalesce(1)
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"

    def count_spare_writers(df):
        task_dates_df = df.select(
            "snapshot_date", spark_partition_id().alias("task")
        ).distinct()
        return (
            int(spark.conf.get(max_writers_key))
            - task_dates_df.groupBy("task").count().agg(F.max("count")).first()[0]
        )

    spare_writer_counts = spy_on_writes(monkeypatch, "parquet", count_spare_writers)
    with session_settings(
        spark,
        {
            max_writers_key: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        write_snapshots(snapshots_df, tmp_path)
        assert spark.conf.get(max_writers_key) == "0"
    assert len(spare_writer_counts) == 1 and spare_writer_counts[0] > 0
    assert_rows_equal(read_snapshots(spark, tmp_path), snapshots_df)
