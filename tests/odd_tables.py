"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from tests.helpers import at, epoch

HOT = "HOTUSD"
EDGE_CASE_SYMBOLS = [
    " hotusd ",
    'QU"OTE',
    "BACK\\SLASH",
    "ÉURO😀",
    "～WIDE",
    "#HASH",
    "null",
    "A\r\nB",
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe,HOT,1",
    b"1741650000,HOT\xed\xa0\x80,1",
    b"1741650000,HOT",
    b"1741650000,HOT,1,",
    b",,",
    b"1741650000000,HOT,1",
    b"-1,HOT,1",
    b"1741650000,,1",
    b"1741650000,HOT,NaN",
    b"1741650000,HOT,12.5d",
    b"1741650000,HOT,1e999",
    b"1741650000,HOT,+1",
    b"1741650000,HOT,1\n",
    "1741650000,HOT,١٢".encode(),
    b"<html>" + b"busy, " * 500,
]

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"price":"1"}]',
    '{"price":"1"',
    '{"price":"1"} tail',
    '{"price":"1"}{"price":"2"}',
    '{"price":"1"},{"price":"2"}',
    "{'price':'1'}",
    "{}",
    '{"Price":"1"}',
    '{"price":null}',
    '{"price":true}',
    '{"price":{"last":"1"}}',
    '{"price":["1"]}',
    '{"price":"abc"}',
    '{"price":""}',
    '{"price":"1e999"}',
    '{"price":" 2.675 "}',
    '{"price":"-0.001"}',
    '{"price":0.125}',
    '{"price":12}',
    '{"data":{"price":"1"}}',
    '\n{ "extra" : [1, {"price": 3}],\n "price" : "1.50" }\n',
    '{"pr\\u0069ce":"\\u0034.5"}',
    "<html>try again, later</html>",
]

EDGE_CASE_LINES = [
    "timestamp,symbol,price",
    "",
    "2025-03-10 23:55:00,HOTUSD",
    "2025-03-10 23:55:00,HOTUSD,1.002025-03-10 23:55:10,HOTUSD,2.00",
    '"2025-03-10 23:55:00,HOTUSD,1.00',
    '2025-03-10 23:55:00,"HOTUSD",1.00',
    "2025-02-30 10:00:00,HOTUSD,1.00",
    "2025-03-10 24:00:00,HOTUSD,1.00",
    "2025-03-10 23:59:60,HOTUSD,1.00",
    "2025-03-10T23:55:00,HOTUSD,1.00",
    "2025-03-10 23:55:00,,1.00",
    "2025-03-10 23:55:00,HOTUSD,Infinity",
    "SOME_TIME,, 9.5 ",
]


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = Random(7)
    bars, files = _generate_archive(rng)
    return {
        "tick_messages": _generate_messages(rng),
        "ticker_responses": _generate_responses(rng),
        "price_log": _generate_price_log(rng),
        "smoke_probes": [
            (1, at(5.7), "PROBE", "1.11"),
            (2, at(5.2), "PROBE", "1.11"),
            (3, at(9), "LOST", "2.22"),
        ],
        "raw_bars": bars,
        "bar_files": files,
        "decision_logs": _generate_decisions(rng),
        "experiment_runs": [
            (1, at(0), 6, 0.6, 1.0),
            (2, at(0), 6, 0.6, 1.0),
            (3, at(60), 0, 0.57, 2.5),
            (4, at(90), 40, 0.5, 0.0),
            (5, at(99), 3, 0.9, 1.0),
        ],
    }


def _random_walk(rng: Random, price: float, steps: int) -> list[float]:
    prices, trend = [], 0.0
    for _ in range(steps):
        trend = 0.7 * trend + rng.gauss(0, 0.001)
        price *= 1 + trend
        prices.append(round(price, 6))
    return prices


def _generate_messages(rng: Random) -> list[tuple]:
    ticks = [
        (3 * step + 0.25, HOT, price)
        for step, price in enumerate(_random_walk(rng, 41e3, 500))
    ]
    ticks += [
        (10 * step, "PEGGED", "1.50" if step % 40 else "1.5001") for step in range(150)
    ]
    ticks += [(second, "SPARSE", 7) for second in (0, 30, 61, 121, 182, 900, 1320)]
    ticks += [(700, HOT, "4.1e4")] * 400
    ticks += [(second, HOT, 1e6) for second in range(1, 1500, 37)]
    ticks += [
        (710, "ZERO", price) for price in ("0", "-0.0", "-3", " 2.675 ", "0.125", "1E3")
    ]
    for symbol in EDGE_CASE_SYMBOLS:
        ticks += [
            (500 + 9 * step, symbol, p)
            for step, p in enumerate(_random_walk(rng, 0.3, 40))
        ]

    delays = [0.5] * 30 + [-20, 60, 119, 121, 4000]
    messages = [
        (second + rng.choice(delays), f"{epoch(second)},{symbol},{price}")
        for second, symbol, price in ticks
    ]
    messages += [
        (800 + delay, f"{epoch(800)},EDGE,{delay}")
        for delay in (-1e-6, 0, 120, 120.000001)
    ]
    arrivals = [(second, text.encode()) for second, text in messages]
    arrivals += [(50 * i, payload) for i, payload in enumerate(MALFORMED_PAYLOADS)]
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        (3 * i, at(second), None, payload)
        for i, (second, payload) in enumerate(arrivals)
    ]


def _generate_responses(rng: Random) -> list[tuple]:
    polls = [(7 * i + 0.5, HOT, 200, body) for i, body in enumerate(EDGE_CASE_BODIES)]
    for symbol in (HOT, "", "A,B", *EDGE_CASE_SYMBOLS):
        for step, price in enumerate(
            _random_walk(rng, 41e3, 150 if symbol == HOT else 12)
        ):
            status = rng.choice([200, 200, 429, None])
            polls.append(
                (
                    10 * step,
                    symbol,
                    status,
                    f'{{"price":"{price}"}}' if status else None,
                )
            )
    return [
        (2 * i, at(second), *rest)
        for i, (second, *rest) in enumerate(polls + polls[-30:])
    ]


def _generate_price_log(rng: Random) -> list[tuple]:
    lines = [
        f"{at(7 * step)},{HOT},{p:.2f}"
        for step, p in enumerate(_random_walk(rng, 41e3, 220))
    ]
    lines += [f"{at(second)},SPARSE,7.00" for second in range(0, 200, 5)]
    lines += [f"{at(5 * step)},PEGGED,1.50" for step in range(20)]
    lines += [lines[3]] * 150 + [f"{at(5)},PROBE,1.11"] * 2
    rng.shuffle(lines)
    lines += [*EDGE_CASE_LINES, f"{at(9)},LOST,2.225", "timestamp,symbol,price"]
    return [(5 * i, line) for i, line in enumerate(lines)]


def _generate_archive(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate bars around three year boundaries, plus a symbol with one or two bars per day."""
    bars = []
    for start in (datetime(year, 12, 31, 23, 45) for year in (2021, 2022, 2023)):
        market = _random_walk(rng, 1, 200)
        for symbol, count in (
            (HOT, 200),
            ("FOLLOWS", 130),
            ("", 110),
            (EDGE_CASE_SYMBOLS[3], 30),
        ):
            base_prices = _random_walk(rng, rng.choice([0.02, 900]), count)
            beta = 0 if symbol == "" else 3
            for step in (step for step in range(count) if step % 47 != 46):
                time = start + timedelta(seconds=10 * step)
                bars.append(
                    (time, symbol, round(base_prices[step] * market[step] ** beta, 8))
                )
    for step, price in enumerate(_random_walk(rng, 5, 70)):
        bars.append((datetime(2023, 12, 1) + timedelta(hours=17 * step), "RARE", price))
    price_levels = (
        [2.0] * 40 + [2.5, 0.0, 3.0, -1.0, 4.0] + [2.0] * 30 + _random_walk(rng, 2, 25)
    )
    for step, price in enumerate(price_levels):
        unaligned_time = datetime(2023, 12, 31, 23, 50) + timedelta(seconds=10.5 * step)
        bars.append((unaligned_time, "FLAT", price))
    bars.append((datetime(2024, 6, 1), "ALONE", 1.0))

    bars.sort()
    raw_bars = [(*bar, i // 25) for i, bar in enumerate(bars)]
    write_times = {file_id: time for time, _, _, file_id in raw_bars}
    files = [
        (i, f"part-{i * 37 % 101:03}.parquet", 900, time)
        for i, time in write_times.items()
    ]
    files += [(200, "a.parquet", 466, at(0)), (201, "a.PARQUET", 9, at(0))]
    files += [(202, "listed-without-rows.parquet", 9, at(0))]

    # File 300 is not listed in bar_files. It backfills gaps and supersedes bars in much older files.
    raw_bars = [
        (*bar[:3], 300) if i % 190 == 100 else bar for i, bar in enumerate(raw_bars)
    ]
    raw_bars += [
        (time, symbol, price * 1.001, 300) for time, symbol, price, _ in raw_bars[::160]
    ]
    time, symbol, price, file_id = raw_bars[50]
    raw_bars += [raw_bars[50]] * 600 + [(time, symbol, price * 1.002, file_id)]
    raw_bars += [
        (time, symbol, invalid, 301)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    raw_bars += [
        (None, symbol, price, 1),
        (time, None, price, 1),
        (None, None, None, 201),
    ]
    rng.shuffle(raw_bars)
    return raw_bars, files


def _generate_decisions(rng: Random) -> list[tuple]:
    rows = []
    for step in range(700):
        time = datetime(2018, 12, 20) + timedelta(hours=3 * (step // 2))
        symbol = HOT if step % 7 else rng.choice(EDGE_CASE_SYMBOLS)
        ret_fwd = rng.gauss(0, 0.01)
        for run_id in (1, *rng.sample([2, 3, 4, 99], 2)):
            correlated_proba = min(max(0.5 + 10 * ret_fwd + rng.gauss(0, 0.15), 0), 1)
            proba_up = rng.choice([correlated_proba] * 8 + [0.0, 0.5, 0.57, 0.6, 1.0])
            rows.append((run_id, time, symbol, proba_up, int(ret_fwd > 0), ret_fwd))
    valid_row = rows[3]
    rows += [valid_row] * 700 + [(3, at(0.5), "", 0.7, 0, 0.01)]
    invalid_fields = [
        (1, None),
        (2, None),
        (3, None),
        (3, math.nan),
        (3, 1.5),
        (4, 2),
        (5, math.inf),
    ]
    for col_index, value in invalid_fields:
        rows.append((*valid_row[:col_index], value, *valid_row[col_index + 1 :]))
    rng.shuffle(rows)
    return [(2 * i, *row) for i, row in enumerate(rows)]
