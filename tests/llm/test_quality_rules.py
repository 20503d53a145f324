import random
import re
from collections import Counter

import pytest

from feedmill.llm.quality_rules import Rule, apply_rules
from tests.comparison import rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab#😀 \n\r", k=rng.randrange(60))) for _ in range(200)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts, 100)]
    result = (
        apply_rules(documents(spark, rows)).select("text", *COUNT_COLUMNS).collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (text, *reference_counts(text)) for _, text in rows
    )


def test_each_rule_flags_only_its_target_text(spark):
    lines = [prose(seed, 12).replace("\n", " ") for seed in range(10)]
    texts = {
        (): prose(0),
        ("too_short",): prose(0, 49),
        ("repeated_phrases",): " ".join(lines[:3] * 2),
        ("word_length",): f"{prose(0)} {'x' * 1000}",
        ("symbols",): f"{prose(0)} {'#' * 9}",
        ("stop_words",): " ".join(f"word{i}" for i in range(60)),
        ("repeated_lines",): "\n".join(line + "\nRead\nmore" for line in lines),
        ("bullet_lines",): "\n".join(f" • {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line}… " for line in lines),
    }
    result = apply_rules(documents(spark, enumerate(texts.values())))
    assert rows_of(result.select("doc_id", "failed_rules", "kept")) == [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(texts)
    ]


def test_boundary_values_and_zero_denominators_pass(spark):
    rules = [Rule("marks", "n_symbols", per="n_words", least=0.25, most=0.5)]
    texts = ["# b c d", "# # c d", "# # # d", "a b c d", ""]
    result = apply_rules(documents(spark, enumerate(texts)), rules).select(
        "doc_id", "kept"
    )
    assert [passed for _, passed in rows_of(result)] == [True, True, False, False, True]


def test_rules_run_in_one_pass_without_udfs_or_shuffles_when_filtered(spark, small):
    plan = get_executed_plan(
        apply_rules(spark.read.parquet(f"{small}/documents.parquet")).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce(text") == 2


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(documents(spark, [(1, junk(0))]))
    (row,) = apply_rules(docs).collect()
    assert (row.kept, row.score, row["a.b c"]) == (False, "score", "a.b c")
    assert apply_rules(docs.limit(0)).collect() == []


def test_rejects_unknown_measure(spark):
    with pytest.raises(ValueError, match="no measure 'n_verbs'"):
        apply_rules(documents(spark, []), [Rule("verbs", "n_verbs", least=1)])
