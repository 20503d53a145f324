"""Edge-case rows for the source tables. All test data here is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.tables import SCHEMAS, table_path

NOON = datetime(2024, 2, 28, 12)
LARGE_ID = 2**40
NAN, INFINITY = float("nan"), float("inf")


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, given a DDL schema string or a table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_tweet(seq: int, written: datetime = NOON, **fields) -> dict:
    """Build a tweet record with valid defaults, overridden by ``fields``."""
    return {
        "seq": seq,
        "source_id": 77,
        "id": str(abs(seq) % LARGE_ID + 1),
        "text": "Plain words #glimvorax",
        "actor": "ana",
        "location": "Norvia",
        "date": written.strftime("%Y-%m-%d %I:%M:%S ")
        + ("AM" if written.hour < 12 else "PM"),
        "received_at": written + timedelta(seconds=2.5),
        **fields,
    }


def _edge_case_tweets() -> list[dict]:
    spam = " ".join(f"#spam{i}" for i in range(45))
    cases = [
        *(
            {"id": tweet_id}
            for tweet_id in ("", "007", "7\n", "٧", "1" * 19, "9" * 18, None)
        ),
        *(
            {"text": text}
            for text in (
                None,
                "",
                " \t",
                "#",
                "#Vo! x#vo ##Zhu_2 #",
                "#ΟΔΟΣ #İz ßﬁ",
                "#𠀀a 𠀀b",
            )
        ),
        *(
            {"text": text}
            for text in (spam, spam, f"{spam} #glimvorax", "a #glimvorax\n")
        ),
        *({"actor": actor} for actor in (None, "", "Vrolquin", "vrolquin ")),
        {"actor": "vrolquin", "text": None},
        *(
            {"location": location}
            for location in (None, "", "\U0001f600", "\uff21", "\xe9", "e\u0301")
        ),
        *(
            {"date": date}
            for date in (
                None,
                "2024-02-30 01:00:00 AM",
                "2024-02-28 00:30:00 AM",
                "2024-02-28 13:00:00 PM",
                "2024-02-28 01:00:60 PM",
                "2024-02-28 01:00:00 pm",
                "2024-02-28 01:00:00 PM\n",
                "1969-12-31 11:59:59 PM",
                "1500-01-01 12:00:00 AM",
            )
        ),
        *(
            {"received_at": NOON + timedelta(seconds=delay)}
            for delay in (3600, 3600.001, -3600)
        ),
        *({"id": "500", "text": text} for text in ("sent first", "sent again")),
        *(
            {
                "actor": "night",
                "written": datetime(2024, 2, 27, 23, 45) + timedelta(seconds=offset),
            }
            for offset in (0, 1800, 3601)
        ),
        # 02:30 on this date falls in the daylight saving time gap in some time zones.
        {"written": datetime(2023, 3, 12, 2, 30), "text": "#bygone"},
        {"written": datetime(2024, 3, 4, 9), "text": "the last word"},
    ]
    rows = [make_tweet(LARGE_ID + i, **overrides) for i, overrides in enumerate(cases)]
    rows += [make_tweet(seq, location=None, source_id=78) for seq in (0, -100, 2**62)]
    return rows + [make_tweet(LARGE_ID + 1000, text="flood #glimvorax #flood")] * 700


def _edge_case_feed_lines() -> list[tuple]:
    record = {"id": "", "text": 'a\n"é😀', "actor": " a ", "location": "x"}
    valid = json.dumps({**record, "date": "2024-02-29 12:00:00 AM"})
    lines = [
        *(
            valid,
            f" \t{valid}\r\n",
            valid + "x",
            valid + valid,
            f"{valid},{valid}",
            f"{valid}]",
        ),
        *(
            valid[:-1],
            f"[{valid}]",
            json.dumps(valid),
            valid.replace('"actor"', "'actor'"),
        ),
        *(
            valid.replace('"id": ""', f'"id": {value}')
            for value in ("1", "null", "true", "{}")
        ),
        *(
            valid.replace('"id"', '"ID"'),
            valid.replace("02-29", "02-30"),
            "{}",
            "null",
            "",
            None,
        ),
    ]
    return [(LARGE_ID + i, 9, line) for i, line in enumerate(lines)] * 2 + [
        (-1, 9, valid)
    ]


def _entries(*pairs: tuple) -> list[dict]:
    return [{"hashtag": hashtag, "count": count} for hashtag, count in pairs]


def _edge_case_rows() -> dict[str, list]:
    overflow_entries = _entries(
        ("glimvorax", 2**31 - 1), ("glimvorax", 2**31 - 1), ("Glimvorax", 1)
    )
    timestamps = [
        None,
        -1,
        0,
        0,
        2**63 - 1,
        -(2**63),
        -2208988800000,
        253402300799999,
        1678588200000,
    ]
    return {
        "tweets": _edge_case_tweets(),
        "feed_lines": _edge_case_feed_lines(),
        "actors": [
            (LARGE_ID, "ana", "Old", 3),
            (LARGE_ID + 1, "ana", None, 500),
            (-5, "", "", None),
        ],
        "subjects": [(LARGE_ID, "vo"), (LARGE_ID + 1, "Zhu_2 #")],
        "interests": [(LARGE_ID + 1, LARGE_ID, 2**31 - 1)] * 2
        + [(LARGE_ID + 1, -9, 4), (LARGE_ID + 9, 0, None)],
        "sentences": list(
            enumerate(["a\rb\r\nc\n", "\x00 x\xa0\r", "", None, '"#,\\'], LARGE_ID)
        ),
        "drafts": [
            (LARGE_ID + i, 77, LARGE_ID, LARGE_ID + i, LARGE_ID, epoch_ms)
            for i, epoch_ms in enumerate(timestamps)
        ],
        "draws": [
            (LARGE_ID + i, u, u, u)
            for i, u in enumerate([None, NAN, 0.0, 1.0, -0.5, 1.5, INFINITY, -INFINITY])
        ],
        "tallies": [
            *[(LARGE_ID, LARGE_ID, 0, overflow_entries)] * 2,
            (
                LARGE_ID + 1,
                LARGE_ID,
                0,
                [None, *_entries((None, 1), ("a", None), ("glimvorax", 0))],
            ),
            (LARGE_ID + 2, LARGE_ID + 1, 1, None),
            (LARGE_ID + 3, LARGE_ID + 1, 2, []),
        ],
        "stored_totals": [("VO", 2**40, NOON), ("bygone", 1, NOON)],
        "watchlists": [
            (name, "ana") for name in ("", "007", "a/b=c", "Ü", "ü", "x" * 300)
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, adding edge-case rows and shuffling."""
    for name, extra_rows in _edge_case_rows().items():
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist() + [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.column_names, row, strict=True))
            )
            for row in extra_rows
        ]
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(output_dir, name)
        )
