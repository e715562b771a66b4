"""However rows are ordered, batched or interrupted, each stream must end up with its SQL definition's rows."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placard.runtime.shared_path import SharedPath
from placard.schema import TABLE_SCHEMAS
from placard.sources.inputs import stream_input
from placard.sources.warehouse import Table
from placard.streaming import citations, followups, grades, pages
from tests.support.compare import run_sql, assert_rows_equal, run_sql_definition
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    INITIAL,
    make_arrow_table,
    day,
    inspection,
    make_snapshot_rows,
    write_tables,
)

STREAMS = [
    (pages.stream_page_ingest, "landing_files", pages.page_log),
    (grades.stream_latest_grade, "inspections", grades.live_grades),
    (grades.stream_boro_top_violations, "inspections", grades.live_boro_top),
    (
        citations.stream_history_dedup,
        "inspection_snapshots",
        citations.citation_versions,
    ),
    (citations.stream_four_week_violations, "inspections", citations.moving_counts),
    (followups.stream_inspection_rounds, "inspections", followups.inspection_rounds),
    (followups.stream_reinspection_match, "inspections", followups.repeat_alerts),
]
STREAMS_WITH_LOOKUPS = [
    stream
    for stream in STREAMS
    if stream[2] not in (pages.page_log, citations.moving_counts)
]


class FileStreamHarness:
    """An input table that grows by one file per delivery, and a stream that takes one file per batch."""

    def __init__(self, warehouse, folder, table, start):
        self._warehouse = warehouse
        self._folder = folder
        self._table = table
        self._start = start
        self._files = folder / f"{table}.parquet"
        self._files.mkdir()

    def deliver(self, rows):
        path = self._files / f"part-{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[self._table]), path)
        return path

    def start(self, **options):
        stream = stream_input(
            self._warehouse.spark, str(self._folder), self._table, files_per_batch=1
        )
        return self._start(stream, self._warehouse, **options)

    def catch_up(self):
        self.start().awaitTermination()


@pytest.mark.parametrize(
    ("start", "table", "result"),
    STREAMS,
    ids=[start.__name__ for start, _, _ in STREAMS],
)
def test_batches_restarts_and_a_crash_change_nothing(
    warehouse, tmp_path, monkeypatch, start, table, result
):
    rows = generate_edge_case_tables(seed=2)[table]
    random.Random(0).shuffle(rows)
    inbox = FileStreamHarness(warehouse, tmp_path, table, start)

    inbox.deliver(rows[0::3])
    inbox.catch_up()
    so_far = write_tables(tmp_path / "so_far", **{table: rows[0::3]})
    assert_rows_equal(
        result(warehouse).read(), run_sql_definition(so_far, start.__name__)
    )

    publish = SharedPath.publish_text

    def publish_and_crash(*arguments):
        publish(*arguments)
        raise OSError("made-up crash just after the batch's first commit")

    inbox.deliver(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(SharedPath, "publish_text", publish_and_crash)
        inbox.catch_up()

    inbox.deliver(rows[2::3])
    inbox.catch_up()
    whole = write_tables(tmp_path / "whole", **{table: rows})
    assert_rows_equal(
        result(warehouse).read(), run_sql_definition(whole, start.__name__)
    )

    if start is pages.stream_page_ingest:
        good = "SELECT feed_id, file_path, unnest(typed) FROM landed_records WHERE reason IS NULL"
        assert_rows_equal(
            warehouse.read(pages.PAGE_RECORDS), run_sql(whole, good, "landed_records")
        )
        assert_rows_equal(
            warehouse.read(pages.PAGE_BAD_RECORDS),
            run_sql_definition(whole, "csv_quarantine"),
        )


@pytest.mark.parametrize(
    ("start", "table", "result"),
    STREAMS_WITH_LOOKUPS,
    ids=[start.__name__ for start, _, _ in STREAMS_WITH_LOOKUPS],
)
def test_a_batch_of_one_location_reads_a_small_part_of_what_is_stored(
    warehouse, tmp_path, monkeypatch, start, table, result
):
    def visits(camis):
        return make_snapshot_rows(
            "2024-01-01",
            inspection(camis, "2023-01-01", inspection_type=INITIAL),
            inspection(camis),
        )

    inbox = FileStreamHarness(warehouse, tmp_path, table, start)
    inbox.deliver([row for number in range(320) for row in visits(str(number))])
    inbox.catch_up()

    read, locations_read = Table.read, []

    def watched_read(*arguments):
        rows = read(*arguments)
        if "camis" in rows.columns:
            locations_read.append(rows.select("camis").distinct().count())
        return rows

    monkeypatch.setattr(Table, "read", watched_read)
    inbox.deliver(visits("7"))
    inbox.catch_up()
    assert 0 < sum(locations_read) < 320 / 8


def test_a_late_visit_joins_two_inspection_rounds_in_a_running_stream(
    warehouse, tmp_path
):
    inbox = FileStreamHarness(
        warehouse, tmp_path, "inspections", followups.stream_inspection_rounds
    )
    table = followups.inspection_rounds(warehouse)
    inbox.deliver(
        [inspection(when="2023-01-01"), inspection(when="2023-06-30", score=30)]
    )
    running = inbox.start(interval="100 milliseconds")
    try:
        running.processAllAvailable()
        assert table.read().count() == 2
    finally:
        running.stop()

    inbox.deliver([inspection(when="2023-04-01")])
    inbox.catch_up()
    assert_rows_equal(
        table.read(), [("1", day("2023-01-01"), day("2023-06-30"), 3, 30)]
    )


def test_a_new_grade_takes_back_the_old_violations(warehouse, tmp_path):
    inbox = FileStreamHarness(
        warehouse, tmp_path, "inspections", grades.stream_boro_top_violations
    )
    inbox.deliver(
        [
            inspection(when="2023-01-01"),
            inspection(when="2023-06-01", violation_code="02B", grade=None),
        ]
    )
    inbox.catch_up()
    assert_rows_equal(grades.live_boro_top(warehouse).read(), [("04L", None, 1, 1)])

    inbox.deliver(
        [
            inspection(when="2023-06-01", violation_code="02B"),
            inspection(when="2022-01-01"),
        ]
    )
    inbox.catch_up()
    assert_rows_equal(grades.live_boro_top(warehouse).read(), [("02B", None, 2, 1)])


def test_a_file_written_long_ago_is_not_dropped(warehouse, tmp_path):
    inbox = FileStreamHarness(
        warehouse, tmp_path, "inspections", grades.stream_latest_grade
    )
    inbox.deliver([inspection("1")])
    inbox.catch_up()
    os.utime(inbox.deliver([inspection("2")]), (1e9, 1e9))
    inbox.catch_up()
    assert_rows_equal(
        grades.live_grades(warehouse).read().select("camis"), [("1",), ("2",)]
    )
