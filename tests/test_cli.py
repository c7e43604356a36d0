"""Tests for the command-line interface."""

import pytest

from daymark import StoredTable
from daymark.cli import main
from daymark.plans.catalog import discover_queries
from tests.comparison import collect_sorted_rows


def test_publishes_calendar(spark, tmp_path, capsys):
    main(
        [
            "calendar",
            "--start",
            "2025-07-01",
            "--end",
            "2025-07-31",
            "--parity",
            "--path",
            str(tmp_path),
        ]
    )
    assert "Loaded 31 days" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path)).read().filter("is_holiday").isEmpty()


def test_lists_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_runs_orders_report_by_default(spark, awkward_dir, tmp_path):
    main(["run", "--data", str(awkward_dir), "--result", f"{tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").agg({"order_count": "sum"}).first()[0]
        == 200
    )


def test_passes_date_range_to_query(spark, awkward_dir, tmp_path):
    date_range_args = ["--start", "1999-01-01", "--end", "1999-12-31"]
    main(
        [
            "run",
            "--data",
            str(awkward_dir),
            *date_range_args,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    years_df = (
        spark.read.parquet(f"{tmp_path}/result").select("fiscal_year_label").distinct()
    )
    assert collect_sorted_rows(years_df) == [("FY 1999",), (None,)]


@pytest.mark.parametrize(
    ("option", "complaint"), [("--store", "--store"), ("--as-of", "as_of")]
)
def test_rejects_option_unsupported_by_query(tmp_path, option, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", "date_keys", "--data", str(tmp_path), option, "2024-01-01"])
