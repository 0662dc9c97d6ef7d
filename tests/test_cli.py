"""End-to-end CLI tests that chain commands as a data pipeline would."""

import csv
import logging
import shutil

import pytest

from tallystar.cli import main
from tallystar.sources.releases import Store
from tallystar.sources.warehouse import FACT, QUARANTINE, Warehouse
from tallystar.streaming import monitors


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a CLI runner that expands `@` to the sample data directory and `~` to `tmp_path`."""
    roots = {"@": data_root / "sf0.001", "~": tmp_path}

    def expand_path(arg):
        return str(roots[arg[0]] / arg[1:]) if arg[0] in roots else arg

    return lambda command: main([expand_path(arg) for arg in command.split()])


def read_saved_rows(directory) -> list[dict]:
    rows = []
    for part_path in sorted(directory.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_pipeline_from_csv_feed_to_reports_and_forecast(spark, run, tmp_path, caplog):
    run("query read_raw_csv --data @ --output ~")
    for _ in range(2):
        run("load --feed ~read_raw_csv --csv --warehouse ~warehouse")
    release = Warehouse(spark, str(tmp_path / "warehouse")).current()
    fact_count = release.read(FACT).count()
    quarantine_count = release.read(QUARANTINE).count()
    assert fact_count + quarantine_count == len(
        read_saved_rows(tmp_path / "read_raw_csv")
    )

    run("check --warehouse ~warehouse")
    run("report --warehouse ~warehouse --output ~reports")
    report = read_saved_rows(tmp_path / "reports/partner_health")
    pct_changes = [float(row["pct_change"] or "inf") for row in report]
    assert len(list(tmp_path.glob("reports/[a-z]*"))) == 6 and pct_changes == sorted(
        pct_changes
    )

    run("migrate --warehouse ~warehouse --extracts ~csv --target ~second")
    extract_args = "--fact-csv ~csv/fact_performance --partners-csv ~csv/dim_partner"
    with caplog.at_level(logging.INFO, "tallystar"):
        run(f"health-from-csv {extract_args} --one-line-records --output ~a")
    assert f"Read {fact_count} facts and {len(report)} partners" in caplog.text
    run("health-from-feed --feed @performance_feed.parquet --output ~b")
    assert read_saved_rows(tmp_path / "a/partner_health") == report
    assert read_saved_rows(tmp_path / "b/partner_health") == report

    run("extract --warehouse ~warehouse --output ~a")
    run("forecast --history ~a/monthly_partner_revenue --csv --output ~a")
    run("forecast-from-feed --feed @performance_feed.parquet --output ~b")
    from_extract, from_feed = (
        read_saved_rows(tmp_path / name / "revenue_forecast") for name in "ab"
    )
    assert from_extract and sorted(map(str, from_extract)) == sorted(
        map(str, from_feed)
    )
    assert read_saved_rows(tmp_path / "a/forecast_backtest")
    assert read_saved_rows(tmp_path / "a/forecast_chart_series")
    assert (
        Store(spark, str(tmp_path / "b")).read(QUARANTINE).count() == quarantine_count
    )


def test_stream_resumes_without_double_counting(spark, run, data_root, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_root / "sf0.001/performance_feed.parquet", tmp_path / "inbox")
    for _ in range(2):
        run("stream monthly-trend --inbox ~inbox --output ~trend")
    release = Store(spark, str(tmp_path / "trend")).current()
    assert release.number == 1 and not release.read(monitors.MONTHLY_TREND).isEmpty()


def test_report_fails_on_missing_warehouse(run):
    with pytest.raises(SystemExit, match="No star"):
        run("report --warehouse ~nowhere --output ~reports")


def test_load_rejects_table_missing_feed_columns(run):
    with pytest.raises(SystemExit, match="lacks the columns"):
        run("load --feed @dim_partner.parquet --warehouse ~warehouse")
