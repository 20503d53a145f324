import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedmill.llm import substring_dedup, word_windows
from feedmill.llm.corpus import select_keyed_texts
from feedmill.llm.substring_dedup import remove_repeated_passages
from tests.comparison import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^ \t-\r]+", text or ""))


def reference_remaining_words(rows, window_size: int) -> Counter:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(words[i : i + window_size], doc_id)
    remaining_words = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = (
            i
            for i in starts
            if first_doc_by_window[words[i : i + window_size]] < doc_id
        )
        removed = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        remaining_words[
            doc_id, *(word for i, word in enumerate(words) if i not in removed)
        ] += 1
    return remaining_words


def collect_remaining_words(cleaned) -> Counter:
    return Counter((row.doc_id, *split_words(row.text)) for row in cleaned.collect())


@pytest.mark.parametrize(
    ("size", "minimiser", "bucket_strings"),
    [(1, 8, 2048), (7, 2, 2048), (7, 3, 4), (7, 7, 2048)],
)
def test_random_texts_match_brute_force(
    spark, any_size, size, minimiser, bucket_strings
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("abé", k=rng.randrange(40))) for _ in range(80)]
    rows = [(rng.randrange(70), text) for text in texts + texts[:5]]
    bucketing_options = {"minimiser": minimiser, "bucket_strings": bucket_strings}
    cleaned = remove_repeated_passages(
        documents(spark, rows), size, **bucketing_options
    )
    assert collect_remaining_words(cleaned) == reference_remaining_words(rows, size)


def test_handles_edge_case_rows_and_passage_lengths_around_window_size(spark, any_size):
    passages = [
        prose(seed, n_words) for seed, n_words in ((20, 49), (21, 50), (22, 300))
    ]
    rows = [(n, f"x{n} {passage}\ty{n}") for n, passage in enumerate(passages * 2, 100)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "spam " * 5000),
        (201, "spam " * 60),
        (202, prose(1)),
    ]
    cleaned = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert collect_remaining_words(cleaned) == reference_remaining_words(rows, 50)
    assert rows_of(cleaned.select("spans", "start").distinct()) == [("spans", "start")]


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    texts = [" a b c a b c\n", "x\n\ny a  b\tc\nz a b c", "a b c d", "b c d", None]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts)), 3)
    assert rows_of(cleaned) == [
        (0, " a b c a b c\n", ()),
        (1, "x\n\ny\nz", ((2, 5), (6, 9))),
        (2, "d", ((0, 3),)),
        (3, "", ((0, 3),)),
        (4, None, ()),
    ]


def test_distinguishes_windows_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_windows, "rolling_hashes", lambda values, _: np.zeros(len(values))
    )
    segments = pa.table({"doc_id": [3, 1, 2], "text": ["a b c d", "b c x", "c d"]})
    duplicate_mask = word_windows.WordWindows(segments, 2).repeats()
    assert duplicate_mask.tolist() == [False, True, True, False, False, False]


def test_shared_boilerplate_does_not_cause_bucket_skew(spark):
    rows = [
        (n, f"{prose(n, 60)} {prose(-1, 30)} {prose(n + 5000, 60)}")
        for n in range(2, 602)
    ]
    texts = select_keyed_texts(documents(spark, rows)).withColumn(
        "start", lit(0).cast("long")
    )

    def get_max_bucket_size(max_strings: int) -> int:
        frequent_minimisers = substring_dedup._find_frequent_minimisers(
            texts, 50, 8, max_strings
        )
        segments = substring_dedup._build_bucketed_segments(
            texts, 50, 8, frequent_minimisers, b""
        )
        return segments.groupBy("bucket").count().agg(F.max("count")).first()[0]

    assert get_max_bucket_size(10**6) > 200
    assert get_max_bucket_size(20) <= 20


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
