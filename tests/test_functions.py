import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, expr, lit

from feedmill.functions import maps, numbers, randomness, text, times
from feedmill.sources.json_lines import with_json_string_fields
from tests.awkward import make_df
from tests.comparison import rows_of


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(data_type: str, expression, cases: dict) -> None:
        df = make_df(spark, f"place int, x {data_type}", enumerate(cases))
        results = [value for _, value in rows_of(df.select("place", expression))]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_uppercase_uses_full_unicode_case_mapping(check):
    samples = ["Die Straße ist leer. #berlin", "ﬁ ŉ ǰ ᾳ", "ı i é", "e\u0301\t😀", ""]
    check(
        "string",
        text.uppercase("x"),
        {None: None, **{word: word.upper() for word in samples}},
    )


def test_with_hashtag_appends_to_trimmed_text(check):
    cases = {
        "\t a  b \r": "a  b #life",
        "\x00\xa0a\u3000\n": "\xa0a\u3000 #life",
        " ": " #life",
    }
    check("string", text.with_hashtag("x", lit("life")), {**cases, None: None})


def test_hashtags_are_lowercased_and_deduplicated(check):
    cases = {
        "#Vo! x#vo ##Zhu_2 #": ("vo", "zhu_2"),
        "#ΟΔΟΣ.Α #İ": ("οδος", "i̇"),
        "#e\u0301x #a-b #٣² #𠀀": ("e", "a", "٣", "𠀀"),
        "none": (),
        None: None,
    }
    check("string", text.hashtags("x"), cases)


def test_words_excludes_hashtags(check):
    cases = {
        "A a#Tag b_1, ##c # d": ("a", "a", "b_1", "d"),
        "#𠀀x 𠀀y": ("𠀀y",),
        "": (),
    }
    check("string", text.words("x"), cases)


def test_extract_last_hashtag_considers_duplicates(check):
    check(
        "string",
        text.extract_last_hashtag("x"),
        {"#a #b #A!": "a", "#a #": "a", "no": None},
    )


def test_parse_counter_accepts_only_canonical_positive_integers(check):
    invalid_cases = dict.fromkeys(
        ["", "0", "07", "7.0", " 7", "7\n", "-7", "٧", "1" * 19, None]
    )
    check(
        "string",
        numbers.parse_counter("x"),
        {"1": 1, "9" * 18: 10**18 - 1, **invalid_cases},
    )


def test_batch_index_is_exact_for_negative_and_large_positions(check):
    positions = [1, 100, 101, 0, -99, -100, 2**63 - 1, 2**53 + 9]
    check(
        "bigint",
        numbers.batch_index(col("x"), 100),
        {x: (x - 1) // 100 for x in positions},
    )
    with pytest.raises(ValueError, match="batch size"):
        numbers.batch_index(col("x"), 0)


def test_parse_date_requires_exact_format_and_valid_date(check, far_from_utc):
    cases = {
        "2013-04-01 12:05:09 AM": datetime(2013, 4, 1, 0, 5, 9),
        "2013-04-01 12:00:00 PM": datetime(2013, 4, 1, 12),
        "2024-02-29 11:59:59 PM": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 01:00:00 AM": datetime(1582, 10, 10, 1),
    }
    invalid_dates = [
        "2023-02-29 01:00:00 AM",
        "2024-13-01 01:00:00 AM",
        "2024-01-01 1:00:00 AM",
    ]
    invalid_dates += [
        "2024-01-01 01:00:00",
        " 2024-01-01 01:00:00 AM",
        "٢024-01-01 01:00:00 AM",
        "",
        None,
    ]
    check("string", times.parse_date("x"), {**cases, **dict.fromkeys(invalid_dates)})


def test_format_epoch_ms_matches_python(check, far_from_utc):
    rng = random.Random(3)
    timestamps = [-1, times.MIN_EPOCH_MS, times.MAX_EPOCH_MS]
    timestamps += [
        hour * 3_600_000 - offset_ms for hour in range(25) for offset_ms in (0, 1)
    ]
    timestamps += [
        rng.randint(times.MIN_EPOCH_MS, times.MAX_EPOCH_MS) for _ in range(200)
    ]

    def format_utc(epoch_ms: int) -> str:
        time = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_ms // 1000)
        return time.strftime("%Y-%m-%d %I:%M:%S ") + ("AM" if time.hour < 12 else "PM")

    out_of_range = dict.fromkeys([times.MIN_EPOCH_MS - 1, times.MAX_EPOCH_MS + 1, None])
    check(
        "bigint",
        times.format_epoch_ms(col("x")),
        {**{x: format_utc(x) for x in timestamps}, **out_of_range},
    )


def test_ntz_to_timestamp_interprets_input_as_utc(check, far_from_utc):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    check("timestamp_ntz", times.ntz_to_timestamp("x"), {ts: ts for ts in timestamps})


@pytest.mark.parametrize(
    ("n", "kept"), [(2, {"c": 3, "a": 1}), (0, {}), (9, dict(a=1, b=1, c=3))]
)
def test_top_n_entries_keeps_largest_values(spark, n, kept):
    counts = expr("map('b', 1L, 'a', 1L, 'c', 3L)")
    assert spark.range(1).select(maps.top_n_entries(counts, n)).first()[0] == kept


def test_top_n_entries_rejects_negative_n():
    with pytest.raises(ValueError, match="negative"):
        maps.top_n_entries("counts", -1)


def test_uniform_values_are_evenly_distributed_and_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        *(randomness.uniform(1, salt, "id").alias(salt) for salt in "ab")
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 < low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_json_parsing_accepts_only_standard_objects(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":"x",}',
        '{"a":"x","b":NaN}',
        '{"a":"x","b":01}',
        '{"a":"\t"}',
        '{a:"x"}',
    ]
    malformed += [
        '{"a":"x"}/**/',
        '{"a":"x"},"1"]',
        '{"a":"\\q"}',
        '{"a":["x"',
        '\xa0{"a":"x"}',
    ]
    valid = {'{"a":"\\u00e9\\n"}': "é\n", '{"b":{"a":"x"}}': None, '{"a":1e999}': None}
    lines_df = make_df(spark, "line string", [(line,) for line in [*malformed, *valid]])
    assert rows_of(with_json_string_fields(lines_df, "line", ["a"])) == sorted(
        [(line, False, None) for line in malformed]
        + [(line, True, a) for line, a in valid.items()]
    )
