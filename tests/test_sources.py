"""Test download parsing, table I/O and upserts. The malformed files are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, lit

from barloom.sources import keyed_table
from barloom.sources.downloads import Downloads
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import load, read_bars, read_table, write_table
from tests.builders import (
    make_bars,
    collect_column,
    day,
    collect_rows,
    write_csv_files,
    table,
)
from tests.compare import assert_same_rows

HEADER = "Date,Open,High,Low,Close,Volume"
KEY_VALUE_SCHEMA = "key string, value int"


def parse_downloads(spark, *bodies):
    files = [(file_id, "A", body) for file_id, body in enumerate(bodies)]
    return Downloads.from_table(table(spark, "raw_files", files))


def test_columns_resolve_by_name_regardless_of_order_quoting_and_line_endings(spark):
    body = (
        '\ufeff\r\nVolume,Note,"Close",Close,Low,High,Open,Date\r\n\r\n'
        '7,"halt, ""x""",4,40,3,2,"1","1 ""May"", 2024"\r\n'
        "7,,4\r\n"
        "7,,4,40,3,2,1, 2024-05-02 ,surplus"
    )
    assert collect_rows(
        parse_downloads(spark, body).rows.drop("file_id", "symbol")
    ) == [
        (0, '1 "May", 2024', 1, 2, 3, 4, None, 7),
        (1, None, None, None, None, 4, None, 7),
        (2, " 2024-05-02 ", 1, 2, 3, 4, None, 7),
    ]


def test_only_finite_decimals_parse_as_numbers(spark):
    valid = {" 12 ": 12, "1.5e+02": 150, "-.5": -0.5, "+3.": 3}
    invalid = ['"12,5"', "NaN", "null", "-", "Infinity", "1e999", "1d", "0x10", ""]
    body = "\n".join([HEADER, *(f"d,{text}" for text in (*valid, *invalid))])
    opens = [
        value
        for _, value in collect_rows(
            parse_downloads(spark, body).rows, "row_no", "open"
        )
    ]
    assert opens == [*valid.values(), *[None] * len(invalid)]


def test_files_missing_required_columns_are_rejected(spark):
    downloads = parse_downloads(
        spark, None, "\n", "Date, Open,High,Low,close,Volume\n1\n2\n", HEADER
    )
    assert collect_rows(downloads.files.drop("symbol")) == [
        (0, False, HEADER, "", 0),
        (1, False, HEADER, "", 0),
        (2, False, "Open,Close", "Date, Open,High,Low,close,Volume", 2),
        (3, True, "", HEADER, 0),
    ]
    assert downloads.rows.isEmpty()


def test_reading_directory_matches_reading_raw_files_table(
    spark, medium_data, tmp_path
):
    raw_files = load(spark, medium_data, "raw_files")
    file_ids = write_csv_files(raw_files, tmp_path)
    original_id = lit(file_ids).cast("array<bigint>")[col("file_id").cast("int")]
    actual = Downloads.read(spark, str(tmp_path))
    expected = Downloads.from_table(raw_files)
    assert_same_rows(actual.rows.withColumn("file_id", original_id), expected.rows)
    assert_same_rows(
        actual.files.withColumn("file_id", original_id).drop("path", "hidden"),
        expected.files,
    )


def test_every_csv_file_in_directory_is_read_or_rejected(spark, tmp_path):
    body = f"{HEADER}\n2024-01-02,1,1,1,1,1\n".encode()
    (tmp_path / "more").mkdir()
    for name in (
        "A+ 5%.csv",
        ".DJI.csv",
        "more/_X.csv",
        "_Y=F.csv",
        "B.Csv",
        "C.csv.bak",
    ):
        (tmp_path / name).write_bytes(body)
    (tmp_path / "D.CSV.gz").write_bytes(gzip.compress(body))
    downloads = Downloads.read(spark, str(tmp_path))
    assert collect_rows(downloads.rows, "symbol") == [
        ("A+ 5%",),
        ("B",),
        ("D",),
        ("_Y=F",),
    ]
    assert collect_rows(downloads.refused, "symbol", "hidden") == [
        (".DJI", True),
        ("_X", True),
    ]


def test_extra_columns_are_preserved_as_strings_with_unique_names(spark):
    bodies = (
        f'{HEADER},Note,close,Note\nd,1,1,1,1,1,"a,b", x,z',
        f"a.b,{HEADER},Note\n7,d",
    )
    downloads = parse_downloads(spark, *bodies)
    extra_columns = downloads.extra_columns()
    assert extra_columns == {"Note": "Note", "a.b": "a.b", "close": "close (2)"}
    rows = sorted(downloads.rows_with(extra_columns).collect())
    assert [row[-3:] for row in rows] == [("a,b", None, " x"), (None, "7", None)]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, sliced):
    (tmp_path / "X=F.csv").write_text(
        "\n".join([HEADER, *(f"d,{i}" for i in range(2000))])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = Downloads.read(spark, str(tmp_path / "X=F.csv")).rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_rows(df, "symbol", "row_no", "open") == [
        ("X=F", i, i) for i in range(2000)
    ]


@pytest.mark.parametrize("read", [Downloads.read, read_table, read_bars])
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def test_csv_round_trip_preserves_values_and_nulls(spark, tmp_path):
    rows = [
        (' Ω,"x" ', day(0.1234567), 0.1 + 0.2, None, "Bullish"),
        ("#1", day(1), -1e-300, 5e22, None),
        ("", day(2), 0.0, None, ""),
    ]
    schema = "symbol string, ts timestamp_ntz, close double, rsi_14 double, supertrend string"
    df = table(spark, schema, rows)
    assert_same_rows(write_table(df, str(tmp_path), "csv"), df, tolerance=0)
    assert_same_rows(read_bars(spark, str(tmp_path)), df, tolerance=0)


def test_clean_csv_with_download_header_is_read_with_given_symbol(spark, tmp_path):
    (tmp_path / "clean.csv").write_text("Close,Date,Adj Close\n5.5,2024-01-02,\n")
    bars = read_bars(spark, str(tmp_path / "clean.csv"), symbol="X")
    assert collect_rows(bars, "symbol", "ts", "close", "adj_close") == [
        ("X", day(1), 5.5, None)
    ]


def test_csv_round_trip_preserves_column_types(spark, tmp_path):
    df = table(
        spark,
        "ts timestamp_ntz, volume bigint, price string, n int",
        [(day(0), 2**53 + 1, "x", 3)],
    )
    write_table(df, str(tmp_path), "csv")
    assert_same_rows(read_bars(spark, str(tmp_path)), df, tolerance=0)


def test_external_csv_columns_resolve_by_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'symbol,Date,Close,Volume\n"A,1",2024-01-01,5,{2**53 + 1}\n'
    )
    (tmp_path / "b.csv").write_bytes(b"Close,Open,Date,symbol\r\n6,7,2024-01-02,B\r\n")
    actual = collect_rows(
        read_bars(spark, str(tmp_path)), "symbol", "ts", "open", "close", "volume"
    )
    assert actual == [("A,1", day(0), None, 5, 2**53 + 1), ("B", day(1), 7, 6, None)]
    (tmp_path / "c.csv").write_text("Date,Volume\n2024-01-03,0.5\n")
    assert dict(read_bars(spark, str(tmp_path)).dtypes)["volume"] == "double"


@pytest.mark.parametrize("time", ["03/01/2024", ""])
def test_unparseable_bar_timestamp_raises(spark, tmp_path, time):
    (tmp_path / "a.csv").write_text(f"Date,Close\n2024-01-01,5\n{time},6\n")
    with pytest.raises(ValueError, match=f"cannot read '{time}' in column ts"):
        read_bars(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_does_not_overwrite_its_input(spark, tmp_path, file_format):
    path = str(tmp_path / "a b")
    write_table(table(spark, KEY_VALUE_SCHEMA, [("a", 0)]), path, file_format)
    with pytest.raises(ValueError, match="overlaps the input"):
        write_table(read_table(spark, path), path)
    assert collect_rows(read_table(spark, path)) == [("a", 0)]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upserts_update_and_insert_rows_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    write_table(table(spark, KEY_VALUE_SCHEMA, [("a", 0), ("b", 0)]), str(tmp_path))
    target = KeyedTable(spark, str(tmp_path), ["key"])
    for value, key in enumerate("cdcef", start=1):
        target.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", value), (key, value)]))
    expected = [("a", 0), ("b", 5), ("c", 3), ("d", 2), ("e", 4), ("f", 5)]
    assert collect_rows(read_table(spark, str(tmp_path))) == expected
    assert collect_rows(target.read(before=2)) == [
        ("a", 0),
        ("b", 2),
        ("c", 1),
        ("d", 2),
    ]


def test_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"])
    assert target.read(KEY_VALUE_SCHEMA).isEmpty()
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), version=0)
    table(spark, KEY_VALUE_SCHEMA, [("half", 0)]).write.parquet(
        f"{tmp_path}/_changes/change_no=1"
    )
    assert collect_rows(target.read()) == [("a", 1)]
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 2)]), version=1)
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 3)]), version=1)
    assert collect_rows(target.read()) == [("a", 1), ("b", 2)]


def test_large_upsert_to_one_month_shuffles_only_that_month(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEYS", 1)
    write_table(
        make_bars(spark, {"A": [1, 2, 3], "B": [4, 5, 6]}, step_days=31), str(tmp_path)
    )
    target = KeyedTable(spark, str(tmp_path), ["symbol", "ts"])
    target.upsert(make_bars(spark, {"A": [7, 8], "C": [None, 9]}, step_days=31))
    assert collect_column(target.read(), "close", ["symbol", "ts"]) == [
        7,
        8,
        3,
        4,
        5,
        6,
        9,
    ]
    target.read().explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(ts,2024-02-01T00:00), LessThan(ts,2024-03-01T00:00)" in plan
    )


def test_compaction_rewrites_only_changed_months_and_expires_old_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    write_table(make_bars(spark, {"A": [1, 2, 3]}, step_days=31), str(tmp_path))
    target = KeyedTable(spark, str(tmp_path), ["symbol", "ts"])
    target.upsert(make_bars(spark, {"A": [10]}))
    # Simulate a restart: this process no longer owns the directories written so far.
    monkeypatch.setattr(keyed_table, "_own_folders", {})
    for close in range(31, 38):
        target.upsert(make_bars(spark, {"A": [None, None, close]}, step_days=31))
    assert collect_rows(target.read(), "ts", "close") == [
        (day(0), 10),
        (day(31), 2),
        (day(62), 37),
    ]
    partitions = [
        (path.parent.name[-1], int(path.name[9:]) % 12)
        for path in tmp_path.rglob("month_no=*")
    ]
    assert sorted(partitions) == [("1", 0), ("1", 2), ("5", 2), ("7", 2)]
    assert target.superseded() == [f"{tmp_path}/_changes/change_no=0"]


@pytest.mark.parametrize("closes", [{"A": [1, 2, 3], "B": [None, 4]}, {}])
def test_month_partitioned_table_round_trips_and_accepts_new_partition(
    spark, tmp_path, closes
):
    bars = make_bars(spark, closes, 31)
    new_bars = make_bars(spark, {"C": [None, 5]}, step_days=400)
    target = KeyedTable(spark, str(tmp_path / "price_bars.parquet"), ["symbol", "ts"])
    target.create(bars)
    assert_same_rows(read_table(spark, target.path), bars)
    assert target.read_months([1999 * 12]).columns == bars.columns
    target.upsert(new_bars)
    assert_same_rows(target.read_months([2025 * 12 + 1]), new_bars)
    assert_same_rows(load(spark, str(tmp_path), "price_bars"), bars.union(new_bars))
    with pytest.raises(FileExistsError):
        target.create(new_bars)
