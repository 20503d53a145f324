"""Document-level text statistics, implemented as built-in Spark expressions."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from feedmill.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, extract_words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las los no para por que se su un una y",
}

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = rf"^{WHITESPACE_PATTERN}*[-*•‣◦▪]{WHITESPACE_PATTERN}"
ELLIPSIS_SUFFIXES = ("...", "…")


class TokenizedText(NamedTuple):
    """Columns for the full text, its words, and the lines that contain at least one word."""

    whole: Column
    words: Column
    lines: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a loop."""
    return transform(array(value), body)[0]


def _count(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _count_stop_words(text: TokenizedText) -> Column:
    stop_words = {word for words in STOP_WORDS.values() for word in words.split()}
    case_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    return _count(text.words, lambda word: word.isin(case_variants))


def _count_ellipsis_lines(text: TokenizedText) -> Column:
    ascii_ellipsis, unicode_ellipsis = ELLIPSIS_SUFFIXES
    trimmed = transform(text.lines, lambda line: rtrim(line, lit(" \t\r")))
    return _count(
        trimmed,
        lambda line: line.endswith(ascii_ellipsis) | line.endswith(unicode_ellipsis),
    )


def _count_repeated_trigram_words(text: TokenizedText) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    words = text.words
    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def build_trigram(word: Column, pos: Column) -> Column:
        phrase = concat_ws(" ", word, words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, idx: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_trigrams, idx + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        starts = F.filter(sorted_trigrams, is_repeated)["at"]
        positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        return size(array_distinct(positions))

    return let(sort_array(transform(start_words, build_trigram)), count_covered_words)


MEASURES: dict[str, Callable[[TokenizedText], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_symbols": lambda text: regexp_count(text.whole, lit(SYMBOL_PATTERN)),
    "n_capitals": lambda text: regexp_count(text.whole, lit(r"\p{Lu}")),
    "n_digits": lambda text: regexp_count(text.whole, lit("[0-9]")),
    "n_punctuation": lambda text: regexp_count(text.whole, lit(r"\p{P}")),
    "n_stop_words": _count_stop_words,
    "n_distinct_words": lambda text: size(array_distinct(text.words)),
    "n_repeat_words": _count_repeated_trigram_words,
    "n_lines": lambda text: size(text.lines),
    "n_dup_lines": lambda text: size(text.lines) - size(array_distinct(text.lines)),
    "n_bullet_lines": lambda text: _count(
        text.lines, lambda line: line.rlike(BULLET_PATTERN)
    ),
    "n_ellipsis_lines": _count_ellipsis_lines,
}


def measure(text: Column, names: Iterable[str]) -> Column:
    """Compute the named `MEASURES` for a non-null text column, as a struct of 64-bit counts."""
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in MEASURES]:
        raise ValueError(
            f"there is no measure {unknown[0]!r}; choose from {list(MEASURES)}"
        )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words_and_lines = struct(extract_words(text).alias("words"), lines.alias("lines"))

    def compute_measures(parts: Column) -> Column:
        tokenized = TokenizedText(text, parts["words"], parts["lines"])
        return struct(
            *(MEASURES[name](tokenized).cast("long").alias(name) for name in names)
        )

    return let(words_and_lines, compute_measures)
