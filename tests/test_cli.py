from pathlib import Path

import pytest

from feedmill import cli
from feedmill.plans import batch_counts, batch_reports, ingestion, merged_report
from feedmill.sources.tables import table_path
from tests.comparison import assert_same_rows, rows_of, run_sql


def run(job: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([job, *flags])


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_streaming_job_writes_plain_parquet_table(spark, small, tmp_path):
    run(
        "count-locations",
        input=table_path(small, "tweets"),
        output=tmp_path,
        batch_size=5,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("part"),
        run_sql(batch_counts.SMALL_BATCH_LOCATION_COUNTS_SQL, small),
    )


def test_ingest_lines_uses_raw_line_schema(spark, small, tmp_path):
    dirs = {name: tmp_path / name for name in ("output", "quarantine", "save")}
    run("ingest-lines", input=table_path(small, "feed_lines"), **dirs)
    expected = run_sql(ingestion.INGEST_FEED_LINES_SQL, small)
    assert_same_rows(spark.read.parquet(str(dirs["save"])), expected)


def test_replaying_two_stored_feeds_is_idempotent(spark, small, tmp_path):
    inputs = {
        "input": table_path(small, "tweets"),
        "lines": table_path(small, "feed_lines"),
    }
    dirs = {name: tmp_path / name for name in ("output", "quarantine", "replay")}
    for save_path in (tmp_path / "first", tmp_path / "second"):
        run(
            "report-merged-feeds",
            **inputs,
            **dirs,
            bytes_per_delivery=80_000,
            save=save_path,
        )
        expected = run_sql(merged_report.MERGED_FEEDS_REPORT_SQL, small)
        assert_same_rows(spark.read.parquet(str(save_path)), expected)
    assert len(list(tmp_path.glob("output/records/delivery=*"))) > 1


def test_saves_report_and_cleans_up_temporary_tables(spark, small, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("feedmill/*"))
    run(
        "accumulate-locations",
        tweets=table_path(small, "tweets"),
        save=tmp_path / "out",
    )
    expected = run_sql(batch_reports.RUNNING_LOCATION_TOTALS_SQL, small)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    assert set(checkpoint_dir.glob("feedmill/*")) == paths_before


def test_counts_locations_in_synthetic_feed(spark, small, tmp_path):
    run(
        "write-synthetic-feed",
        population=small,
        output=tmp_path / "feed",
        rows=250,
        seed=7,
    )
    run("count-locations", input=tmp_path / "feed", output=tmp_path / "counts")
    batch_sizes = (
        spark.read.parquet(f"{tmp_path}/counts").groupBy("batch_id").sum("count")
    )
    assert rows_of(batch_sizes) == [(0, 100), (1, 100), (2, 50)]
