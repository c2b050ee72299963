"""Small, randomly generated input tables rich in edge cases: nulls, ties, rounding midpoints and boundary values."""

import random
from datetime import date, timedelta

from failwatch.sources.master_files import HEADER
from tests.builders import csv_line, make_delivery, make_fail, make_feed_record, notice

DAYS = [date(2024, 5, 20) + timedelta(offset) for offset in range(18)] + [
    date(2024, 12, 31),
    date(2025, 1, 2),
]
TICKERS = ["AAA", "aaa", "AAA ", "B.B", ""]
COUNTERPARTIES = ["P1", "P2", "p1", "ALL", "～", "\U0001f600"]

VALUES_BY_COLUMN = {
    "settlement_date": DAYS,
    "trade_date": DAYS,
    "side": ["long", "short", " SHORT ", "exempt", ""],
    "ticker": TICKERS,
    "sector": ["ETF", "Bond ETF", "Software", ""],
    "market_cap_tier": ["large", "Large", "mid"],
    "asset_class": ["ETF", "Software Equity"],
    "counterparty_id": COUNTERPARTIES,
    "counterparty_type": ["Broker", "Fund"],
    "quantity_failed": [-1, 0, 1, 5_000, 9_999, 10_000, 10_000, 100_000, 3_000_000_000],
    "price_usd": [0.0, 0.01, 0.1, 10.0, 10.0, 100.0, 1000.0],
    "fail_value_usd": [
        -5_000.0,
        0.0,
        0.1,
        5_000.0,
        99_999.99,
        1e5,
        1e6,
        1_005_000.0,
        5e6,
        1e7,
    ],
    "daily_volume_shares": [-1, 0, 1, 2_000_000, 7_000_000_000],
    "fail_rate_pct": [-0.0001, 0.0, 0.0001, 0.0002, 1.0005, 2.12, 2.12, 3.31, 5.0],
    "days_failed_consecutive": [1, 4, 5, 10],
    "settlement_lag_days": [0, 1, 2, 3, 4, 4, 6, 10, 11],
    "slo_breach": [0, 0, 0, 1, 1, 2],
    "threshold_flag": [0, 0, 1, 2],
    "fail_reason": ["a", "B", 'Other, see "log"', "Dépôt"],
    "regime_base_mult": [1.0, 1.0, 1.005],
    "is_post_t1": [0, 1, 1, 2],
}


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for each input table. The largest tables have about ``size`` rows before duplicates are added."""
    rng = random.Random(seed)

    def randomize_row(row: dict) -> dict:
        values = {
            name: rng.choice(VALUES_BY_COLUMN[name])
            for name in row
            if name in VALUES_BY_COLUMN
        }
        return row | {
            name: None if rng.random() < 0.08 else value
            for name, value in values.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def make_master_file(name: str) -> list[dict]:
        return make_delivery(
            name,
            [
                HEADER,
                "",
                *(csv_line(randomize_row(make_fail())) for _ in range(size // 8)),
                HEADER,
            ],
        )

    revisions = [
        notice(i // 3, revision=i % 3 + 1)
        for i in range(size * 2)
        if rng.random() < 0.5
    ]
    volumes = [
        randomize_row({"daily_volume_shares": 0})
        | {"ticker": "AAA", "market_date": day}
        for day in DAYS[2:]
    ]
    return {
        "fail_events": add_duplicates(
            [randomize_row(make_fail()) for _ in range(size)]
        ),
        "master_csv_lines": make_master_file("a.csv") + make_master_file("B.csv"),
        "fail_notices": add_duplicates(list(map(randomize_row, revisions))),
        "feed_fails": add_duplicates(
            [randomize_row(make_feed_record()) for _ in range(size)]
        ),
        "daily_volumes": add_duplicates(volumes),
        "securities": [
            {"ticker": "AAA", "sector": "ETF", "shares_outstanding": 2_000_000},
            {"ticker": ""},
        ],
        "counterparties": [
            {
                "counterparty_id": "P1",
                "counterparty_type": "Broker",
                "counterparty_size": "mid",
            }
        ],
        "market_regimes": [
            {"valid_from": DAYS[1], "valid_to": DAYS[8], "base_mult": 0.9},
            {"valid_from": DAYS[9], "valid_to": DAYS[-1], "base_mult": 1.1},
        ],
        "market_holidays": [
            {"holiday_date": day}
            for day in (DAYS[4], DAYS[5], DAYS[7], date(2025, 1, 1))
        ],
    }
