from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, collect_list

from feedmill.operators import custom
from feedmill.operators.batching import with_batch
from feedmill.plans import user_code, user_folds
from feedmill.plans.common import batch_sql
from feedmill.sources.feeds import table_feed
from feedmill.streaming.outputs import JobOutput
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql

LARGE_INT = 2**62 + 1

COLLECT_LIST_FOLD = custom.Fold(
    start=lambda *key: [],
    step=lambda acc, seq: [*acc, seq],
    finish=lambda acc: (acc,),
    output="seen array<bigint>",
)


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "n bigint, text string",
        [(LARGE_INT, "a b"), (2, ""), (None, "c"), (3, None)],
    )


def test_filter_rows_passes_fields_in_specified_order(rows):
    def matches(text, n, wanted):
        return (text.upper(), n) == wanted

    filtered_df = custom.filter_rows(
        rows, matches, ["text", "n"], wanted=("A B", LARGE_INT)
    )
    assert rows_of(filtered_df) == [(LARGE_INT, "a b")]


def test_flat_map_rows_emits_zero_or_more_rows(rows):
    def split(text, n, mark):
        for word in (text or "").split():
            yield word + mark, n

    words_df = custom.flat_map_rows(
        rows, split, ["text", "n"], "word string, copy bigint", mark="!"
    )
    assert rows_of(words_df) == [
        (None, "c", "c!", None),
        (LARGE_INT, "a b", "a!", LARGE_INT),
        (LARGE_INT, "a b", "b!", LARGE_INT),
    ]


def test_flat_map_rows_rejects_conflicting_output_columns(rows):
    with pytest.raises(ValueError, match="already in use"):
        custom.flat_map_rows(rows, lambda text: [], ["text"], "TEXT string")


def test_custom_code_runs_on_a_stream(spark, small, tmp_path):
    feed = table_feed(spark, small)
    words_df = user_code.split_words(feed.rows).select(
        "seq", "actor", "position", "word"
    )
    feed.run(JobOutput(spark, str(tmp_path), "words").append(words_df))
    expected = run_sql(user_code.CUSTOM_WORD_SPLIT_SQL, small)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_fold_preserves_order_and_duplicates_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    records = [
        (5, "a"),
        (2, None),
        (6, "a"),
        (1, "a"),
        (3, "a"),
        (2, None),
        (4, "a"),
        (3, "a"),
    ]
    batched_df = with_batch(make_df(spark, "seq bigint, key string", records), 5)
    assert rows_of(
        custom.fold_batches(
            batched_df, COLLECT_LIST_FOLD, ["seq"], ["seq"], keys=["key"]
        )
    ) == [
        (0, None, (2, 2)),
        (0, "a", (1, 3, 3, 4, 5)),
        (1, "a", (6,)),
    ]


def test_fold_initializes_from_key_without_input_fields(spark):
    count_fold = custom.Fold(
        lambda batch: 100 * batch, lambda n: n + 1, lambda n: (n,), "n bigint"
    )
    batched_df = with_batch(spark.range(1, 8).toDF("seq"), 5)
    assert rows_of(custom.fold_batches(batched_df, count_fold, [], [])) == [
        (0, 5),
        (1, 102),
    ]


def test_fold_partitions_groups_by_batch_and_partition(spark):
    batched_df = with_batch(spark.range(1, 7, numPartitions=2).toDF("seq"), 4)
    assert rows_of(
        custom.fold_partitions(batched_df, COLLECT_LIST_FOLD, ["seq"], ["seq"])
    ) == [
        (0, 0, (1, 2, 3)),
        (0, 1, (4,)),
        (1, 1, (5, 6)),
    ]


def make_logging_code(folder: Path, fail_at=None) -> custom.PartitionCode:
    def setup(partition_idx):
        log_file = open(folder / str(partition_idx), "a")
        log_file.write("open ")
        return log_file

    def process_row(log_file, number):
        if number == fail_at:
            raise RuntimeError("row code failed")
        log_file.write(f"{number} ")
        return (-number,)

    def teardown(log_file):
        log_file.write("close")
        log_file.close()

    return custom.PartitionCode(setup, process_row, teardown, "negated bigint")


def test_setup_and_teardown_run_once_per_partition(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    result_df = custom.with_partition_code(
        spark.range(4, numPartitions=2), make_logging_code(tmp_path), ["id"]
    )
    assert rows_of(result_df) == [(number, -number) for number in range(4)]
    logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert logs == {"0": "open 0 1 close", "1": "open 2 3 close"}


def test_teardown_runs_when_row_processing_fails(spark, tmp_path):
    code = make_logging_code(tmp_path, fail_at=1)
    with pytest.raises(PythonException, match="row code failed"):
        custom.with_partition_code(
            spark.range(3, numPartitions=1), code, ["id"]
        ).collect()
    assert (tmp_path / "0").read_text() == "open 0 close"


def make_logging_hooks(folder: Path, fail_at) -> tuple[custom.PartitionHooks, Callable]:
    code = make_logging_code(folder, fail_at)
    return custom.PartitionHooks(code.setup, code.teardown), code.row


def keep_odd_with_diary(rows, folder: Path, fail_at=None):
    hooks, log_row = make_logging_hooks(folder, fail_at)
    return custom.filter_rows_with_context(
        rows, lambda n, context: log_row(context, n)[0] % 2, ["seq"], hooks
    )


def repeat_with_diary(rows, folder: Path, fail_at=None):
    hooks, log_row = make_logging_hooks(folder, fail_at)

    def repeat(n, context):
        return [log_row(context, n)] * (n % 3)

    return custom.flat_map_rows_with_context(
        rows, repeat, ["seq"], "negated bigint", hooks
    ).select("seq")


def sum_with_diary(rows, folder: Path, fail_at=None):
    hooks, log_row = make_logging_hooks(folder, fail_at)
    fold = custom.Fold(
        start=lambda *key, context: 0,
        step=lambda total, n, context: total - log_row(context, n)[0],
        finish=lambda total, context: (total,),
        output="total bigint",
        hooks=hooks,
    )
    return custom.fold_partitions(with_batch(rows, 2), fold, ["seq"], ["seq"]).select(
        "total"
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (keep_odd_with_diary, [1, 3, 5]),
        (repeat_with_diary, [1, 2, 2, 4, 5, 5]),
        (sum_with_diary, [3, 3, 4, 11]),
    ],
)
def test_filter_and_fold_hooks_run_once_per_partition(
    spark, tmp_path, configure, job, expected
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    result_df = job(spark.range(1, 7, numPartitions=2).toDF("seq"), tmp_path)
    assert [value for (value,) in rows_of(result_df)] == expected
    logs = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert logs == {"0": "open 1 2 3 close", "1": "open 4 5 6 close"}


@pytest.mark.parametrize(
    "job", [keep_odd_with_diary, repeat_with_diary, sum_with_diary]
)
def test_filters_and_folds_run_teardown_on_failure(spark, tmp_path, job):
    with pytest.raises(PythonException, match="row code failed"):
        job(
            spark.range(1, 4, numPartitions=1).toDF("seq"), tmp_path, fail_at=2
        ).collect()
    assert (tmp_path / "0").read_text() == "open 1 close"


def test_fold_callbacks_emit_zero_or_more_rows(spark):
    def start(batch, emit):
        if batch == 0:
            emit("start")

    def step(state, seq, emit):
        for _ in range(seq % 3):
            emit(f"step {seq}")
        return seq

    def finish(last_seq, emit):
        for _ in range(last_seq % 3):
            emit("finish")

    fold = custom.Fold(start, step, finish, "said string", emits=True)
    batched_df = with_batch(make_df(spark, "seq bigint", [(1,), (1,), (2,), (3,)]), 2)
    expected = ["finish", "finish", "start", "step 1", "step 1", "step 2", "step 2"]
    assert rows_of(custom.fold_batches(batched_df, fold, ["seq"], ["seq"])) == [
        (0, s) for s in expected
    ]


def test_pack_texts_splits_at_byte_limit(spark):
    texts = ["ab", "é", "", "c", "too long", None, "d"]
    rows = [
        make_tweet(seq, text=text, location="x") for seq, text in enumerate(texts, 1)
    ]
    tweets = make_df(
        spark, "tweets", [*rows, rows[-1], make_tweet(8, text="", location=None)]
    )
    assert [row[2:] for row in rows_of(user_folds.pack_texts(tweets, max_bytes=4))] == [
        (1, 1, 2, 2, 4),
        (2, 4, 4, 1, 1),
        (3, 5, 5, 1, 8),
        (4, 7, 7, 2, 2),
    ]


def test_matching_tweets_and_watchlists_are_counted_per_batch(spark, as_if_large):
    actors = ["ana", "bo", "ana", None, "Ana", "cy", *["bo"] * 60]
    tweets = make_df(
        spark, "tweets", [make_tweet(seq, actor=a) for seq, a in enumerate(actors, 1)]
    )
    entries = [
        ("news", "ana"),
        ("news", "ana"),
        ("arts", "ana"),
        ("arts", "bo"),
        ("none", None),
    ]
    result_df = user_folds.count_reached_watchlists(
        tweets, make_df(spark, "watchlists", entries), 3
    )
    rows = rows_of(result_df)
    assert [row[:3] for row in rows] == [
        (0, 3, 2),
        *((batch, 3, 1) for batch in range(2, 22)),
    ]
    assert all(
        1 <= len(row[3]) <= 3 and list(row[3]) == sorted(set(row[3])) for row in rows
    )
    partition_positions = rows_of(
        result_df.groupBy("fold_partition").agg(collect_list("position"))
    )
    assert all(
        sorted(positions) == list(range(1, len(positions) + 1))
        for _, positions in partition_positions
    )


def test_default_watchlist_counts_match_sql(spark, awkward):
    expected_sql = f"""
        SELECT {batch_sql(100)} AS batch_id, count(DISTINCT n) AS kept,
               count(DISTINCT list_name) AS lists
        FROM (SELECT *, row_number() OVER () AS n FROM tweets) JOIN watchlists USING (actor)
        GROUP BY ALL"""
    counts_df = user_folds.filter_fold_context(spark, awkward).select(
        "batch_id", "kept", "lists"
    )
    assert_same_rows(counts_df, run_sql(expected_sql, awkward))


def test_partition_context_tags_subjects_and_numbers_rows(spark, awkward, as_if_large):
    tagged_df = user_code.partition_context(spark, awkward)
    expected_sql = """
        SELECT seq, subject_idx FROM tweets
        LEFT JOIN subjects ON contains(text, '#') AND subject = string_split(text, '#')[-1]"""
    assert_same_rows(
        tagged_df.select("seq", "subject_idx"), run_sql(expected_sql, awkward)
    )
    partition_positions = defaultdict(list)
    for partition_idx, position in rows_of(
        tagged_df.select("partition_idx", col("position"))
    ):
        partition_positions[partition_idx].append(position)
    assert all(
        positions == list(range(1, len(positions) + 1))
        for positions in partition_positions.values()
    )


def test_partition_folds_find_longest_run_per_file(spark, tmp_path):
    for start, locations in ((1, "abbb"), (5, "bbccc")):
        rows = [
            make_tweet(seq, location=location)
            for seq, location in enumerate(locations, start)
        ]
        writer = make_df(spark, "tweets", rows).coalesce(1).write.mode("append")
        writer.parquet(f"{tmp_path}/tweets.parquet")
    partials_df = user_code.custom_partition_fold(spark, str(tmp_path))
    assert rows_of(partials_df.drop("partition_idx")) == [
        (0, 4, "b", 3, 2),
        (0, 5, "c", 3, 7),
    ]
    assert rows_of(user_code.custom_batch_fold(spark, str(tmp_path))) == [
        (0, 9, "b", 5, 2)
    ]


def test_partition_folds_cover_every_row_once(spark, awkward):
    partials_df = user_code.custom_partition_fold(spark, awkward)
    batch_sizes = run_sql(
        f"SELECT batch_id, row_count FROM ({user_code.CUSTOM_BATCH_FOLD_SQL})", awkward
    )
    assert rows_of(partials_df.groupBy("batch_id").sum("row_count")) == rows_of(
        batch_sizes
    )
