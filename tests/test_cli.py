import json

import pytest

from placard.catalog import discover_queries
from placard.cli import build_parser, main
from tests.support.compare import assert_rows_equal, run_sql_definition


@pytest.fixture
def placard(spark):
    """Run a CLI command in the shared test session, bypassing ``main`` because it would stop the session."""

    def run(*args):
        options = build_parser().parse_args(map(str, args))
        options.action(spark, options)

    return run


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_no_gaps_flag_preserves_published_tables_when_refresh_has_gaps(
    spark, placard, odd_dir, tmp_path
):
    output_args = ["--warehouse", tmp_path / "warehouse", "--publish", "city"]
    placard("analyse", "--inspections", f"{odd_dir}/inspections.parquet", *output_args)
    source_args = [
        "--date",
        "2024-10-04",
        "--recorded",
        odd_dir,
        "--landing",
        tmp_path / "landing",
    ]
    with pytest.raises(SystemExit, match="keep their old content"):
        placard("refresh", "--no-gaps", *source_args, *output_args)
    assert_rows_equal(
        spark.table("city.chain_violations"),
        run_sql_definition(odd_dir, "chain_violations"),
    )


def test_only_flag_runs_selected_analysis(placard, odd_dir, warehouse):
    source_args = ["--inspections", f"{odd_dir}/inspections.parquet"]
    placard(
        "analyse", "--warehouse", warehouse.root, "--only", "latest_grade", *source_args
    )
    placard("analyse", "--warehouse", warehouse.root, "--only", "chain_violations")
    assert_rows_equal(
        warehouse.read("chain_violations"),
        run_sql_definition(odd_dir, "chain_violations"),
    )
    assert not warehouse.table("violations_per_year").exists()
