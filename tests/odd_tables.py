"""Generate a data directory of synthetic edge-case tables for the tests.

Values are sampled from small sets so that ties, duplicates and missing values are frequent.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barloom.sources.tables import table_path
from tests.builders import NAN, make_arrow_table, day

SYMBOLS = ["A", "a", " A", "A ", "Ω/1=F", "𝔸", "ｚ", '"q",', "null", "007"]
DST_TRANSITION = datetime(2024, 3, 10, 2)


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write the nine standard tables (schema only if `empty`) and return the directory path."""
    rng = random.Random(7)
    bars = _make_price_bars(rng)
    tables = {
        "price_bars": bars,
        "raw_bars": [
            (seq * 7 - 900, rng.choice(SYMBOLS), *_make_raw_values(rng))
            for seq in range(700)
        ],
        "raw_files": [
            (-n, rng.choice(SYMBOLS), _make_file_body(rng)) for n in range(40)
        ],
        "bar_updates": _with_duplicates(
            rng, [_update(rng, n, bars) for n in range(300)]
        ),
        "ticks": _with_duplicates(rng, [_make_tick(rng, n) for n in range(900)]),
        "fetch_requests": _with_duplicates(
            rng, [_make_request(rng, n) for n in range(40)]
        ),
        "instruments": [
            _make_instrument(rng, symbol) for symbol in [*SYMBOLS[1:], "idle"]
        ],
        "macro_series": _with_duplicates(rng, _make_macro_readings(rng)),
        "trading_days": [("V", day(n).date()) for n in range(-20, 90) if n % 7 < 5],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(name, [] if empty else rows),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _maybe_missing(rng: random.Random, value, *replacements):
    return rng.choice([None, *replacements]) if rng.random() < 0.15 else value


def _make_price_bars(rng: random.Random) -> list[tuple]:
    timestamps_by_symbol = [
        [day(n) for n in range(-150, 300) if rng.random() < 0.8],
        [DST_TRANSITION + timedelta(minutes=20 * n) for n in range(-60, 60)],
        [day(200) + timedelta(microseconds=n) for n in range(70)],
        [datetime(1969, 1, 1) + timedelta(days=37 * n) for n in range(30)],
        [day(0)],
        [day(0), day(400)],
        *([day(n) for n in range(130) if rng.random() < 0.9] for _ in range(4)),
    ]
    rows = []
    for symbol, timestamps in zip(SYMBOLS, timestamps_by_symbol, strict=True):
        base_price = 50.0
        for index, ts in enumerate(timestamps):
            if symbol != "007" and not 40 < index < 66:
                base_price *= 1 + rng.gauss(0, 0.03)
            is_spike = symbol != "007" and rng.random() < 0.02
            close = base_price * (rng.choice([0, -1, 10]) if is_spike else 1)
            ohlc = (
                base_price + rng.gauss(0, 1),
                close + rng.random(),
                close - rng.random(),
                close,
            )
            adj_close = _maybe_missing(rng, close * 0.9, NAN, 0.0)
            rows.append((symbol, ts, *ohlc, adj_close, rng.choice([0, 5, 10**12])))
    return rows


def _make_raw_values(rng: random.Random) -> list:
    ts = DST_TRANSITION + timedelta(hours=2 * rng.randrange(-40, 40))
    formatted_ts = rng.choice(
        [f"{ts:%F}", f"{ts}", f" {ts}-05:00 ", f"{ts:%FT%TZ}", f"{ts:%F %R}"]
    )
    date_text = _maybe_missing(rng, formatted_ts, "", "2023-02-29", f"{ts:%d/%m/%Y}")
    means = 5, 8, 3, 5, 5, 2
    return [
        date_text,
        *(_maybe_missing(rng, rng.gauss(mean, 2), NAN, 0.0, -0.0) for mean in means),
    ]


def _make_file_body(rng: random.Random) -> str | None:
    column_names = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
    column_order = rng.sample(range(7), rng.choice([7, 7, 7, 6]))
    lines = [[column_names[i] for i in column_order]]
    for _ in range(rng.randrange(25)):
        values = _make_raw_values(rng)
        line = [
            rng.choice(['"{}"', "{}", " {} "]).format(values[i]) for i in column_order
        ]
        lines.append(rng.choice([line] * 6 + [line[:3], line * 2, lines[0], [], [" "]]))
    body = rng.choice(["\n", "\r\n"]).join(",".join(line) for line in lines)
    return _maybe_missing(rng, rng.choice(["", "\n", "\N{BYTE ORDER MARK}"]) + body, "")


def _update(rng: random.Random, update_id: int, bars: list[tuple]) -> tuple:
    symbol, ts, *prices, volume = rng.choice(bars[::17])
    key = _maybe_missing(rng, symbol, "new"), _maybe_missing(rng, ts, day(401))
    if rng.random() < 0.6:
        prices = [
            _maybe_missing(rng, (price or 0) + rng.random(), NAN) for price in prices
        ]
    return (
        update_id,
        *key,
        *prices,
        _maybe_missing(rng, volume),
        day(rng.choice([379, 380, 381])),
    )


def _make_tick(rng: random.Random, trade_id: int) -> tuple:
    ts = DST_TRANSITION + timedelta(
        hours=rng.randrange(-30, 70) / 2, microseconds=rng.randrange(2)
    )
    trade = (
        rng.choice(SYMBOLS[:4]),
        ts,
        _maybe_missing(rng, rng.gauss(9, 1), NAN, 0.0, -1.0),
        3,
    )
    return (
        trade_id,
        *(_maybe_missing(rng, value) for value in trade),
        day(rng.randrange(70, 75)),
    )


def _make_request(rng: random.Random, request_id: int) -> tuple:
    start = day(rng.randrange(-200, 90)).date()
    end = day(rng.randrange(500)).date()
    params = (
        rng.choice([*SYMBOLS, "idle"]),
        start,
        end,
        rng.choice(["1h", "1d", "1wk", "1D"]),
    )
    return request_id, *(_maybe_missing(rng, value) for value in params), day(100.5)


def _make_instrument(rng: random.Random, symbol: str) -> tuple:
    asset_class = rng.choice(["fund", " Fund ", "", "all", "Unknown", None])
    listing = _maybe_missing(rng, "V", "v"), _maybe_missing(rng, "group", "")
    return (
        symbol,
        None,
        asset_class,
        *listing,
        rng.choice([None, "gone", *rng.sample(SYMBOLS, 2)]),
    )


def _make_macro_readings(rng: random.Random) -> list[tuple]:
    return [
        (
            series,
            day(n).date(),
            _maybe_missing(rng, rng.gauss(5, 0.1), NAN, 0.0),
            day(n + delay),
        )
        for series in ("dollar_index", "real_yield", "equity_index", "other")
        for n in range(-100, 280)
        for delay in (1, 4)
        if rng.random() < 0.6
    ]
