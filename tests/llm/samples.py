"""Sample documents for tests. All texts are synthetic, including the corrupted ones."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.awkward import make_df

SYLLABLES = "ba ko mi ran tel su vo ne dri pla os ün é".split()
STOP_WORDS = "the of and to in that with".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept ids spans removed digest file row copies holder content fingerprint text_key "
    "start end length label mark item block count _metadata _0"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of pseudo-words. Different seeds share no long passages."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        parts.append(rng.choice(STOP_WORDS) if rng.random() < 0.3 else pseudo_word)
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).rstrip()


def junk(seed: int, words: int = 80) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    corrupted_variants = (
        [f"{word}$$$" for word in tokens],
        [f"{word.upper()}!!" for word in tokens[:8]] * (words // 8),
        tokens[:1] * words,
    )
    return " ".join(corrupted_variants[seed % 3])


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "Two\xa0Words  \x1c😀 ß\x00İ <|endoftext|>"),
    (None, prose(1)),
    (None, None),
    (7, prose(2)),
    (7, prose(2)),
    (7, prose(3)),
    (-(2**62), prose(4)),
    (2**62, prose(4)),
    (8, prose(5, 30_000)),
]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with operator column names, each set to its own name."""
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
