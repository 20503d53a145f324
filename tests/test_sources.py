"""Tests for feeds, replays and text file I/O."""

import os
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill.operators.taps import tap_stream
from feedmill.plans import batch_counts, branches, filters, ingestion
from feedmill.sources import feeds
from feedmill.sources.feeds import file_feed, ordered_table_feed, replay, table_feed
from feedmill.sources.lines import BYTE_ORDER_MARK, read_sentences, write_lines
from feedmill.sources.tables import read_table, table_path
from feedmill.streaming.outputs import JobOutput
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql


def test_file_feed_reads_partitioned_input(spark, tmp_path):
    tweets = make_df(
        spark, "tweets", [make_tweet(1, location="a"), make_tweet(2, location="b")]
    )
    tweets.write.partitionBy("location").parquet(f"{tmp_path}/in")
    counts = batch_counts.count_locations(
        file_feed(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    assert rows_of(counts) == [(0, "a", 1), (0, "b", 1)]


@pytest.mark.parametrize("job", [filters.copy_tweets, batch_counts.count_locations])
def test_empty_input_directory_produces_no_rows(spark, tmp_path, job):
    (tmp_path / "in").mkdir()
    assert job(file_feed(spark, f"{tmp_path}/in"), f"{tmp_path}/out").count() == 0


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for seq, mtime in ((1, 2e9), (2, 1e9)):
        pq.write_table(
            make_df(spark, "tweets", [make_tweet(seq)]).toArrow(),
            tmp_path / f"in/{seq}",
        )
        os.utime(tmp_path / f"in/{seq}", (mtime, mtime))
        copied_df = filters.copy_tweets(
            file_feed(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        )
    assert copied_df.count() == 2


def test_job_output_can_feed_downstream_job(spark, small, tmp_path):
    deduplicated_df = ingestion.drop_redeliveries(
        table_feed(spark, small), f"{tmp_path}/once"
    )
    ingestion.archive_tweets(
        file_feed(spark, f"{tmp_path}/once"), f"{tmp_path}/archive"
    )
    archive = file_feed(spark, f"{tmp_path}/archive")
    assert_same_rows(
        ingestion.drop_redeliveries(archive, f"{tmp_path}/again"), deduplicated_df
    )


@pytest.mark.parametrize(
    ("parts", "numbers"), [(1, [0, 0, 0]), (3, [0, 1, 2]), (9, [0, 1, 2])]
)
def test_replay_preserves_order_without_empty_micro_batches(
    spark, tmp_path, parts, numbers
):
    tweets = [make_tweet(9, location="c")] * 50 + [
        make_tweet(5, location="b"),
        make_tweet(1, location="a"),
    ]
    feed = replay(
        make_df(spark, "tweets", tweets), f"{tmp_path}/replay", at_least=parts
    )
    counts = batch_counts.count_deliveries(feed, f"{tmp_path}/out")
    assert rows_of(counts) == list(zip("abc", [1, 1, 50], numbers, strict=True))


def test_large_table_is_read_in_bounded_micro_batches(
    spark, small, tmp_path, monkeypatch
):
    read_table(spark, small, "tweets").repartition(3).write.parquet(
        f"{tmp_path}/tweets.parquet"
    )
    monkeypatch.setattr(feeds, "BYTES_PER_PARTITION", 1)
    counts = batch_counts.count_deliveries(
        table_feed(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    assert counts.select("delivery").distinct().count() == 3


@pytest.mark.parametrize("order", ["seq", "received_at"])
def test_large_table_is_replayed_in_ordered_micro_batches(
    spark, small, tmp_path, monkeypatch, order
):
    table_bytes = Path(table_path(small, "tweets")).stat().st_size
    monkeypatch.setattr(feeds, "BYTES_PER_PARTITION", table_bytes // (8 * 7) + 1)
    feed = ordered_table_feed(spark, small, order)
    batches = []
    job = JobOutput(spark, str(tmp_path), "look")
    feed.run(
        job.each_delivery(
            feed.rows.select(order), lambda df, _: batches.append(rows_of(df))
        )
    )
    assert list(chain(*batches)) == rows_of(
        read_table(spark, small, "tweets").select(order)
    )
    assert len(batches) == 7 and max(map(len, batches)) < 1.1 * min(map(len, batches))


def test_replay_resumes_from_failed_micro_batch(spark, tmp_path):
    batches = []

    def flaky_sink(df, batch_id):
        batches.append((batch_id, rows_of(df)))
        if len(batches) == 2:
            raise OSError("the process was lost")

    def run_replay():
        feed = replay(spark.range(3).toDF("seq"), f"{tmp_path}/replay", at_least=3)
        feed.run(
            JobOutput(spark, f"{tmp_path}/out", "look").each_delivery(
                feed.rows, flaky_sink
            )
        )

    with pytest.raises(StreamingQueryException, match="was lost"):
        run_replay()
    run_replay()
    assert batches == [(batch_id, [(batch_id,)]) for batch_id in (0, 1, 1, 2)]


def test_micro_batch_counts_sum_to_totals(spark, awkward):
    counts = rows_of(batch_counts.stream_trigger_counts(spark, awkward))
    totals = rows_of(
        run_sql("SELECT location, count(*) FROM tweets GROUP BY location", awkward)
    )
    assert [(location, total) for location, _, total in counts] == totals
    assert all(
        len(partials) == 3 and sum(partials) == total for _, partials, total in counts
    )


def test_runs_only_selected_branches(spark, small, tmp_path):
    feed = table_feed(spark, small)
    summary = branches.run_branches(feed, str(tmp_path), ["map", "keyed"])
    expected_sql = f"FROM ({branches.FAN_OUT_SQL}) WHERE branch IN ('map', 'keyed')"
    assert_same_rows(summary, run_sql(expected_sql, small))
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == ["keyed", "map"]
    with pytest.raises(ValueError, match="choose branches"):
        branches.run_branches(feed, str(tmp_path), ["sorted"])


def test_tap_stream_reports_observed_metrics(spark, small, tmp_path):
    observed_df = tap_stream(table_feed(spark, small).rows, "all", ["location"])
    writer = observed_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["all"]
    tweets = read_table(spark, small, "tweets")
    assert metrics["rows_seen"] == tweets.count()
    assert metrics["nulls_location"] == tweets.filter("location IS NULL").count()


@pytest.mark.parametrize("files", [1, 4])
def test_text_lines_round_trip(spark, tmp_path, files):
    lines = [
        f"{BYTE_ORDER_MARK}a",
        f"{BYTE_ORDER_MARK}b",
        "",
        "",
        '# "x", \\',
        " \xa0y\t",
    ]
    df = make_df(spark, "line string", [(line,) for line in [*lines, None]])
    write_lines(df.coalesce(files), "line", f"{tmp_path}/text")
    expected = sorted((line, line.strip(" \t")) for line in lines)
    assert rows_of(read_sentences(spark, f"{tmp_path}/text")) == expected
