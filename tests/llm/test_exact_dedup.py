from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from feedmill.llm import exact_dedup
from feedmill.llm.exact_dedup import DigestLedger, drop_exact_duplicates, sha256
from feedmill.streaming.outputs import DeliveryLog
from tests.comparison import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns


def length_as_digest(text):
    return length(text).cast("string").cast("binary")


def reference_verdicts(rows) -> Counter:
    verdicts = Counter()
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if (doc_text or "") == text]
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        verdicts.update(
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )
    return verdicts


def collect_verdicts(index: DigestLedger) -> Counter:
    return Counter(
        rows_of(index.verdicts().select("doc_id", "keep_id", "group_size", "kept"))
    )


@pytest.fixture
def land(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return (
        lambda rows: documents(spark, rows, 2)
        .write.mode("append")
        .parquet(f"{tmp_path}/in")
    )


@pytest.fixture
def open_ledger(spark, tmp_path):
    return lambda *args: DigestLedger(
        spark, f"{tmp_path}/in", f"{tmp_path}/ledger", *args
    )


@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_deduplicates_only_identical_bytes_regardless_of_digest(
    land, open_ledger, any_size, monkeypatch, digest
):
    monkeypatch.setattr(exact_dedup, "BYTES_PER_COMPARISON", 100)
    similar_texts = [
        "a b",
        "a b",
        "A b",
        "a\tb",
        "a\tb",
        "\xe9",
        "é",
        *["flood"] * 200,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(similar_texts, 100)]
    land(rows)
    open_ledger(digest).update()
    assert collect_verdicts(open_ledger(digest)) == reference_verdicts(rows)


def test_state_persists_on_disk_across_restarts(
    spark, land, open_ledger, tmp_path, monkeypatch
):
    initial_rows = [(5, "a"), (6, "b"), (7, "c"), (1, "c")]
    new_rows = [(9, "a"), (2, "b"), (3, "d"), (4, "")]
    land(initial_rows)
    open_ledger().update(bytes_per_delivery=1)
    land(new_rows)
    original_write = DeliveryLog.write

    def write_then_fail(self, df, batch_id):
        original_write(self, df, batch_id)
        raise OSError("the process was lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patch.setattr(DeliveryLog, "write", write_then_fail)
        open_ledger().update(bytes_per_delivery=1)
    query = open_ledger().update(bytes_per_delivery=1)

    assert collect_verdicts(open_ledger()) == reference_verdicts(
        initial_rows + new_rows
    )
    assert [progress.batchId for progress in query.recentProgress] == [2, 3]
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsRemoved) == (5, 0)
    assert any(Path(tmp_path, "ledger/_checkpoint/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_digest_match_with_missing_source_file_raises(land, open_ledger, tmp_path):
    land([(1, "a"), (2, "a"), (3, "a")])
    open_ledger().update()
    next(Path(tmp_path, "in").glob("*.parquet")).rename(tmp_path / "in/renamed.parquet")
    with pytest.raises(ValueError, match="were changed"):
        open_ledger().verdicts()


def test_keeps_one_row_per_text_and_preserves_columns(spark, any_size):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, prose(1))])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        2,
        3,
        4,
        5,
        7,
        7,
        8,
        9,
        2**62,
    ]
    assert deduped_df.exceptAll(docs_df).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
