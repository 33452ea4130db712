"""Tests for bar cleaning and its audits, using synthetic invalid rows."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from barloom.functions.text import parse_time
from barloom.operators import audit, cleaning, profiling
from tests.builders import NAN, collect_column, day, collect_rows, table


@pytest.fixture
def raw(spark):
    rows = [
        (0, "A", "2024-01-02", None, 12, 9, 11, None, 5),
        (1, "A", "2024-01-05", 20, 22, 19, 21, NAN, 7),
        (2, "A", "2024-01-03", 10, 12, 9, NAN, 1, None),
        (3, "A", "2024-01-05T00:00:00Z", 99, 99, 99, 99, 1, 9),
        (4, "A", "junk", 50, 50, 50, 50, 1, 1),
        (5, "A", "2024-01-06", 20, 18, 19, 30, 1, 1),
        (6, "A", "2024-01-07", 20, 22, 19, None, 1, 2),
        (7, "B", None, 1, 1, 1, 1, 1, 1),
    ]
    return table(spark, "raw_bars", rows[::-1])


def test_fills_gaps_in_arrival_order_including_from_dropped_rows(raw):
    assert collect_rows(
        cleaning.clean_bars(raw), "bar_no", "ts", "close", "adj_close", "volume"
    ) == [
        (0, day(2), 21, 1, 0),
        (1, day(4), 21, None, 7),
        (2, day(6), 30, 1, 2),
    ]


def test_time_order_fill_avoids_lookahead(raw):
    assert collect_column(cleaning.clean_bars(raw, fill_order="time"), "close") == [
        11,
        21,
        30,
    ]


def test_audit_accounts_for_every_row(raw):
    audit_df = audit.cleaning_audit(raw, cleaning.fill_gaps(raw))
    assert collect_rows(audit_df) == [
        ("A", 7, 1, 1, 4, 3, 1, 1, 3),
        ("B", 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_rejected_rows_keep_raw_columns_and_include_reason(raw):
    rejected_df = audit.rejected_rows(raw, cleaning.fill_gaps(raw))
    assert rejected_df.columns == [*raw.columns, "reason", "first_seq", "conflicting"]
    assert collect_rows(
        rejected_df, "seq", "open", "reason", "first_seq", "conflicting"
    ) == [
        (0, None, "incomplete", None, None),
        (3, 99, "duplicate", 1, True),
        (4, 50, "bad_date", None, None),
        (5, 20, "inverted", None, None),
        (7, 1, "bad_date", None, None),
    ]


def test_provenance_flags_fills_from_future_and_dropped_rows(raw):
    provenance_df = audit.fill_provenance(cleaning.fill_gaps(raw))
    assert collect_rows(
        provenance_df, "ts", "donor_seq", "from_future", "donor_dropped"
    ) == [
        (day(2), 1, True, False),
        (day(6), 5, False, True),
    ]


def test_deduplication_keeps_first_bar_and_rejects_all_duplicates(spark, sliced):
    duplicates = [
        (seq, "A", "2024-01-01", 1, 2, 1, 1 + seq % 2, None, NAN) for seq in range(300)
    ]
    raw_df = table(spark, "raw_bars", duplicates)
    filled = cleaning.fill_gaps(raw_df)
    assert collect_rows(cleaning.filter_valid_bars(filled).rows, "seq") == [(0,)]
    rejected_counts = (
        audit.rejected_rows(raw_df, filled).groupBy("first_seq", "conflicting").count()
    )
    assert collect_rows(rejected_counts) == [(0, False, 149), (0, True, 150)]


def test_duplicates_are_dropped_before_shuffle(raw, capsys):
    cleaning.deduplicate_by_arrival(cleaning.parse_timestamps(raw)).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_extra_columns_pass_through(raw):
    bars = cleaning.clean_bars(raw.withColumn("feed.name", concat(lit("f"), "seq")))
    assert collect_column(bars, "feed.name") == ["f2", "f1", "f6"]


def test_schema_error_lists_missing_and_found_columns(raw):
    with pytest.raises(
        ValueError, match="missing columns: high, volume; found: seq, symbol"
    ):
        cleaning.clean_bars(raw.drop("high", "volume"))


def test_validation_rejects_wrong_column_types(raw):
    with pytest.raises(ValueError, match="wrong type: close:string"):
        profiling.value_violations(raw.withColumn("close", col("close").cast("string")))


def test_parse_time_accepts_only_iso_formats(spark):
    nine_am = datetime(2024, 3, 1, 9)
    valid_cases = {
        " 2024-03-01 ": datetime(2024, 3, 1),
        "2024-03-01 09:00:00-05:00": nine_am,
        "2024-03-01T09:00:00Z": nine_am,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_cases = [
        *(
            None,
            "",
            "2024",
            "2024-3-1",
            "01/03/2024",
            "2023-02-29",
            "0000-00-00",
            "2024-03-01Z",
        ),
        *(
            "2024-03-01 24:00:00",
            "2024-03-01 09:00",
            "2024-03-01\n",
            "\t2024-03-01",
            "today",
        ),
    ]
    input_df = table(
        spark, "text string", [(text,) for text in (*valid_cases, *invalid_cases)]
    )
    parsed = dict(input_df.select("text", parse_time("text")).collect())
    assert parsed == valid_cases | dict.fromkeys(invalid_cases)
