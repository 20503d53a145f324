"""Tests for merge tables, job outputs and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.concurrency import run_concurrently
from feedmill.plans import quality, stores
from feedmill.sources.tables import read_tables
from feedmill.streaming.merge_table import MAX_PARTS, MergeTable, make_agg_reducer
from feedmill.streaming.outputs import JobOutput
from tests.awkward import make_df
from tests.comparison import assert_same_rows, rows_of, run_sql

SCHEMA = "key bigint, count bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(ordered_by=None) -> MergeTable:
        return MergeTable(
            spark,
            str(tmp_path),
            SCHEMA,
            make_agg_reducer("key", count=F.sum),
            ordered_by,
        )

    return make_table


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


def read_rows_with_arrow(table_dir: Path) -> list[tuple]:
    return rows_of(pq.read_table(table_dir, columns=["key", "count"]))


def test_ordered_write_is_idempotent_and_rewrites_only_last_part(
    open_table, counts, tmp_path
):
    table = open_table("key")
    table.write(counts((1, 1), (2, 1)), 0)
    table.write(counts((3, 1), (11, 1)), 1)
    parts_before = set(tmp_path.glob("part=*"))
    for _ in range(2):
        table.write(counts((11, 2), (21, 2)), 2)
    assert len(parts_before - set(tmp_path.glob("part=*"))) == 1
    assert not any(tmp_path.glob("_*/part=*"))
    assert read_rows_with_arrow(tmp_path) == [(1, 1), (2, 1), (3, 1), (11, 3), (21, 2)]


def test_late_data_is_merged_on_read_until_compaction(open_table, counts, tmp_path):
    open_table("key").write(counts((1, 1), (2, 1), (3, 1)), 0)
    open_table("key").write(counts((2, 5)), 1)
    assert read_rows_with_arrow(tmp_path) == [(1, 1), (2, 1), (2, 5), (3, 1)]
    assert rows_of(open_table("key").read()) == [(1, 1), (2, 6), (3, 1)]
    open_table("key").compact()
    assert read_rows_with_arrow(tmp_path) == [(1, 1), (2, 6), (3, 1)]
    assert len(list(tmp_path.glob("_retired/*"))) == 2


@pytest.mark.parametrize("ordered_by", [None, "key"])
@pytest.mark.parametrize("failing", [0, 1], ids=["first change", "later change"])
def test_recovers_from_interrupted_write(
    open_table, counts, tmp_path, monkeypatch, failing, ordered_by
):
    def fail(*args):
        raise OSError("storage went away")

    for batch_id in range(3):
        if batch_id == failing:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="went away"
            ):
                patch.setattr(storage.ManagedFolder, "move", fail)
                open_table(ordered_by).write(counts((1, 1), (11, 1)), batch_id)
            assert rows_of(open_table(ordered_by).read()) == [
                (1, batch_id + 1),
                (11, batch_id + 1),
            ]
        open_table(ordered_by).write(counts((1, 1), (11, 1)), batch_id)
        assert not any(tmp_path.glob("_staged/*"))
    assert rows_of(open_table(ordered_by).read()) == [(1, 3), (11, 3)]


def test_staging_failure_leaves_table_unchanged(
    open_table, counts, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("storage went away")

    open_table().write(counts((1, 1)), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(storage, "write_json", fail)
        open_table().write(counts((1, 5)), 1)
    assert rows_of(open_table().read()) == [(1, 1)]
    open_table().write(counts((1, 5)), 1)
    assert rows_of(open_table().read()) == [(1, 6)]
    assert not any(tmp_path.glob("_staged/*"))


def test_compacts_small_parts_without_rewriting_base(open_table, counts, tmp_path):
    table = open_table()
    table.write(counts(*((key, 1) for key in range(100))))
    (base_part,) = tmp_path.glob("part=*")
    for _ in range(MAX_PARTS + 2):
        table.write(counts((7, 1)))
    assert rows_of(table.finish().filter("count > 1")) == [(7, MAX_PARTS + 3)]
    assert base_part.exists() and len(list(tmp_path.glob("**/part=*"))) == 4
    assert rows_of(table.read_matching(counts((8, 0), (200, 0)).select("key"))) == [
        (8, 1)
    ]


@pytest.mark.parametrize("ordered_by", [None, "key"])
def test_empty_writes_leave_table_unchanged(open_table, counts, ordered_by):
    for batch_id, rows in enumerate([[], [(1, 1)], [], [(1, 9)]]):
        open_table(ordered_by).write(
            make_agg_reducer("key", count=F.sum)(counts(*rows)), batch_id
        )
    assert rows_of(open_table(ordered_by).read()) == [(1, 10)]


def test_aggregates_rows_with_null_key(open_table, counts):
    for batch_id in range(2):
        open_table().write(counts((None, 1)), batch_id)
    assert rows_of(open_table().read()) == [(None, 2)]


def test_job_output_rejects_changed_settings(spark, tmp_path):
    for _ in range(2):
        JobOutput(spark, str(tmp_path), "count", batch_size=5)
    with pytest.raises(ValueError, match="holds the output of"):
        JobOutput(spark, str(tmp_path), "count", batch_size=100)


def test_job_output_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not empty"):
        JobOutput(spark, str(tmp_path), "count")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"), "feedmill")
    outer_df = storage.materialize(spark.range(3), "outer")
    with storage.scratch_scope():
        storage.materialize(spark.range(3), "inner")
        run_concurrently(spark, lambda: storage.materialize(spark.range(3), "inner"))
        assert len(list(root.glob("inner-*"))) == 2
    assert not any(root.glob("inner-*"))
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.get_shared_root(session) == "hdfs:///shared"


def test_roster_upsert_ignores_older_tweets(spark, awkward, tmp_path):
    tweets, actors = read_tables(spark, awkward, "tweets", "actors")
    for input_df in (tweets.filter("seq > 700"), tweets, tweets.filter("seq < 300")):
        roster = stores.update_roster(input_df, actors, str(tmp_path))
    assert_same_rows(roster, run_sql(stores.UPSERT_ACTOR_LOCATIONS_SQL, awkward))


def test_overwrites_only_replayed_batches(spark, awkward, tmp_path):
    (tweets,) = read_tables(spark, awkward, "tweets")
    for input_df in (tweets.filter("seq <= 750"), tweets.filter("seq > 300")):
        stored_df = stores.correct_replayed_batches(input_df, str(tmp_path))
    assert_same_rows(stored_df, run_sql(stores.REWRITE_REPLAYED_BATCHES_SQL, awkward))


def test_validation_routes_every_tweet_and_reports_violations(spark, awkward, tmp_path):
    tables = read_tables(spark, awkward, "tweets", "actors", "subjects")
    quality.quarantine_tweets(*tables, str(tmp_path))
    invalid_sql = f"({quality.VALIDATE_TWEETS_SQL})"
    expected = {
        "tweets/verdict=valid": f"""SELECT *, [] AS problems
                                    FROM tweets ANTI JOIN {invalid_sql} USING (seq)""",
        "tweets/verdict=quarantined": f"FROM tweets JOIN {invalid_sql} USING (seq)",
        "report": f"""SELECT problem, count(*) AS tweets
                      FROM (SELECT unnest(problems) AS problem FROM {invalid_sql}) GROUP BY problem""",
    }
    for subdir, sql in expected.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{subdir}"), run_sql(sql, awkward)
        )
