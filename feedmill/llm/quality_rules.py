"""Quality rules: a table of thresholds, compiled into a single column expression.

Needs no shuffle and runs no Python on the executors, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from feedmill.llm.corpus import text_or_empty, with_struct_fields
from feedmill.llm.measures import let, measure


class Rule(NamedTuple):
    """Bounds on a count from `feedmill.llm.measures.MEASURES`, or on its ratio to the count ``per``.

    Bounds are inclusive, and a ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = try_divide(
            counts[self.measure], counts[self.per] if self.per else lit(1)
        )
        lower, upper = (lit(bound).cast("double") for bound in (self.least, self.most))
        return coalesce((value < lower) | (value > upper), lit(False))


# Minimum requirements for any text to be worth evaluating further.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)

# Heuristics for prose, based on Rae et al. 2021 ("Scaling Language Models", appendix A).
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def compile_rules(rules: Sequence[Rule], text: Column) -> Column:
    """Build a struct column with the counts the rules use, ``failed_rules`` and ``kept``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    measure_names = list(
        dict.fromkeys(
            name for rule in rules for name in (rule.measure, rule.per) if name
        )
    )

    def evaluate_rules(counts: Column) -> Column:
        violations = (when(rule.is_broken(counts), rule.name) for rule in rules)
        failed_rules = array_compact(array(*violations))
        return struct(
            *(counts[name].alias(name) for name in measure_names),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return let(measure(text, measure_names), evaluate_rules)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Add the counts the rules use, the names of the ``failed_rules``, and the ``kept`` flag.

    Rows are evaluated independently, so ids may be null or duplicated, and empty input gives empty
    output. All counts are 0 for a null or empty text, and long texts are not truncated. Bounds are
    inclusive. Input columns with the same names are replaced, and others are preserved.
    """
    return with_struct_fields(docs, compile_rules(rules, text_or_empty()))
