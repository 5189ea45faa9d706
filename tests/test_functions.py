"""Tests for parsing and cleaning individual values. All numbers, names and addresses are synthetic."""

from datetime import datetime
from seatwright.operators.frames import create_summary_df
from seatwright.operators.quality import parse_signup_times
from tests.laws import collect_sorted_tuples

VALID_TIMESTAMPS = {
    "31/01/2025 18:05:09": datetime(2025, 1, 31, 18, 5, 9),
    "3/2/2025": datetime(2025, 2, 3),
    "3/2/2025 9:05": datetime(2025, 2, 3, 9, 5),
    "  29/02/2024 0:00:01 ": datetime(2024, 2, 29, 0, 0, 1),
    "2025-02-03": datetime(2025, 2, 3),
    "2025-02-03 09:05": datetime(2025, 2, 3, 9, 5),
    "2025-02-03T23:59:59": datetime(2025, 2, 3, 23, 59, 59),
    "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
    "10/10/1582": datetime(1582, 10, 10),
    "1/1/0001": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    *(
        "31/02/2025",
        "29/02/2025",
        "29/02/1900",
        "0/1/2025",
        "1/13/2025",
        "1/1/0000",
        "0000-01-01",
        "1/1/25",
        "1/1/20255",
    ),
    *(
        "1/1/2025 24:00",
        "1/1/2025 9:60",
        "1/1/2025 9:05:60",
        "1/1/2025 9:5",
        "1/1/2025 9",
        "1/1/2025  9:05",
    ),
    *(
        "1/1/2025T09:05",
        "2025-2-3",
        "2025-02-03 9:05",
        "2025-02-03 09:05:00Z",
        "2025-02-03 09:05:00.5",
        "2025",
    ),
    *("1/1/2025\n", "\t1/1/2025", "\t", "١/١/٢٠٢٥", "15/12", "today"),
]


def test_parse_signup_times(spark):
    cases = [
        *((text, timestamp, "ok") for text, timestamp in VALID_TIMESTAMPS.items()),
        *((text, None, "unreadable") for text in INVALID_TIMESTAMPS),
        *((text, None, "missing") for text in (None, "", "   ")),
    ]
    forms_df = create_summary_df(
        spark,
        [(n, text) for n, (text, *_) in enumerate(cases)],
        "id BIGINT, data_inscricao STRING",
    )
    assert [
        (cases[n][0], timestamp, status)
        for n, timestamp, status in collect_sorted_tuples(parse_signup_times(forms_df))
    ] == cases


def apply_cleaner(spark, cleaner, cases: dict) -> dict:
    input_df = create_summary_df(spark, [(text,) for text in cases], "text STRING")
    return dict(collect_sorted_tuples(input_df.withColumn("clean", cleaner("text"))))
