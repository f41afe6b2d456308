"""Small synthetic source tables that are dense in edge cases.

Only key and non-null constraints are respected: months have several dates or none, date intervals
are nested or reversed, values tie, and each table is heavily skewed towards one key.
"""

from __future__ import annotations

import datetime as dt
import random

from tests.support import day, parse_timestamp

SECURITIES = range(1, 17)
DATES = [day(text) for text in """
        1964-12-28 1964-12-31 1965-01-29 1989-11-30 1989-12-15 1989-12-29 1990-01-30 1990-01-31
        1990-02-14 1990-02-28 1990-03-15 1990-03-30 1990-04-30 1990-05-31 1990-07-31 1990-08-31
        1990-09-28 1990-10-31 1990-11-30 1990-12-14 1990-12-31 1991-01-31 1991-02-28 1991-03-28
        1991-04-30 2019-12-31 2020-01-31 2020-02-28 2020-03-13 2020-03-31 2022-12-30 2023-01-31
    """.split()]
CODES = [
    "03783310",
    "59491810",
    "38259P50",
    "0000*@#0",
    "38259p50",
    "0378331",
    "0378331É",
    None,
]
COLLATERAL = ["037833100"] * 4 + [
    "594918104",
    "38259P508",
    "38259p508",
    "037833101",
    "",
    None,
]
UNPARSEABLE_DATES = [
    None,
    "",
    "1990-02",
    "19900131",
    "1990-02-30",
    "1990-1/5",
    "1990-01-31x",
    "n/a",
]


class _EdgeCaseRandom(random.Random):
    def often(self, value, *edge_cases):
        """Return ``value`` 85% of the time, otherwise None or one of ``edge_cases``."""
        return value if self.random() < 0.85 else self.choice([None, *edge_cases])

    def near_a_date(self) -> dt.date:
        return self.choice(DATES) + dt.timedelta(days=self.choice([-1, 0, 0, 1]))

    def spell(self) -> list[dt.date]:
        return sorted(
            [self.near_a_date(), self.near_a_date()], reverse=self.random() < 0.1
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    prices = [
        _make_price_row(rng, s, date)
        for s in SECURITIES
        for date in DATES
        if rng.random() < 0.8
    ]
    return {
        "msf": prices,
        "msf_updates": _make_deliveries(rng, prices),
        "msenames": _make_names(rng),
        "msedelist": _make_delistings(rng),
        "msix": _make_benchmark(rng),
        "membership": _make_membership(rng),
        "float_factors": [
            {"permno": s, "iwf": rng.often(0.5, 0.0)} for s in SECURITIES[2:]
        ],
        "divisors": [
            {
                "indno": index,
                "caldt": date,
                "divisor": rng.often(rng.uniform(1e3, 2e3), 0.0),
            }
            for index in (1, 2, 8)
            for date in DATES[1:]
        ],
        "funda": _make_accounts(rng),
        "secm": [
            {"gvkey": f"0{c}", "iid": issue, "datadate": date, "prccm": rng.often(9.5)}
            for c in range(4)
            for issue in ("01", "02")
            for date in rng.sample(DATES, 12)
        ],
        "company_links": _make_links(rng),
        "repo_trades": _make_trades(rng),
    }


def _make_price_row(rng: _EdgeCaseRandom, security: int, date: dt.date) -> dict:
    ret = rng.randint(-20, 20) / 100
    price = rng.choice([1, 2.5, 10, 40, 300]) * 1.0
    return {
        "permno": security,
        "permco": 100 if security % 2 else 100 + security,
        "date": date,
        "cusip": CODES[security % len(CODES)],
        "ret": (
            0.1
            if security == 4
            else rng.often(ret + rng.choice([0, 0, 0.03]), None, -1.0)
        ),
        "retx": rng.often(ret, None, None, -1.0, -1.5),
        "prc": rng.often(price, -price, 0.0),
        "altprc": rng.often(price + security / 64, -price),
        "vol": (
            0.0 if security == 6 else rng.often(rng.choice([0.0, 0.0, 100.0, 300.0]))
        ),
        "shrout": rng.often(rng.choice([10.0, 10.0, 70.0]), 0.0),
        "cfacshr": rng.often(1.0, 2.0, 2.0, 0.0),
        "cfacpr": rng.often(1.0, 2.0, 2.5, 0.0),
    }


def _make_deliveries(rng: _EdgeCaseRandom, prices: list[dict]) -> list[dict]:
    dates = [*DATES[-7:-2], day("2024-03-28")]
    updated_prices = [
        _make_price_row(rng, rng.randint(1, 18), rng.choice(dates)) for _ in range(80)
    ]
    versions = [
        {
            **row,
            "update_id": update_id,
            "issued_at": dt.datetime(2024, 4, rng.randint(1, 3)),
            "withdrawn": rng.random() < 0.2,
        }
        for update_id, row in enumerate(updated_prices + rng.sample(prices, 12))
    ]
    return rng.with_copies(versions)


def _make_names(rng: _EdgeCaseRandom) -> list[dict]:
    spells = {(s, day("1960-01-01")): day("9999-12-31") for s in SECURITIES[:-2]}
    for _ in range(30):
        start, end = rng.spell()
        spells[rng.choice([1, 1, 1, *SECURITIES[:-1]]), start] = rng.often(end)
    return [
        {
            "permno": security,
            "namedt": start,
            "nameendt": end,
            "shrcd": rng.often(rng.choice([10, 10, 11, 73]), 31, 31),
            "exchcd": rng.often(1),
            "siccd": rng.often(rng.choice([2011, 2099, 7372]), 0),
            "comnam": rng.often(f' Ørsted "{security}", {start.year} '),
        }
        for (security, start), end in spells.items()
    ]


def _make_delistings(rng: _EdgeCaseRandom) -> list[dict]:
    return [
        {
            "permno": security,
            "dlstdt": rng.near_a_date(),
            "dlstcd": rng.often(rng.choice([100, 231, 500, 551, 574, 575, 584])),
            "dlret": rng.choice([None, None, 0.0, -0.2]),
            "dlretx": rng.choice([None, -0.25]),
        }
        for security in [*SECURITIES[1:], 99]
    ]


def _make_benchmark(rng: _EdgeCaseRandom) -> list[dict]:
    return_cols = ("vwretd", "vwretx", "ewretd", "ewretx", "sprtrn")
    return [
        {
            "caldt": date,
            "spindx": rng.uniform(300, 400),
            "totcnt": rng.often(12),
            **{name: rng.often(rng.uniform(-0.1, 0.1), 0.0) for name in return_cols},
        }
        for date in [*DATES[:12], *DATES[13:], day("1990-06-30")]
    ]


def _make_membership(rng: _EdgeCaseRandom) -> list[dict]:
    def make_date_string(date: dt.date) -> str | None:
        variants = [
            date.isoformat(),
            f" {date} ",
            f"{date.year}/{date.month}/{date.day}",
        ]
        return rng.often(rng.choice(variants), *UNPARSEABLE_DATES)

    spells = [{"permno": 1, "indno": 9, "indfam": 1, "mbrstartdt": "n/a"}]
    for _ in range(60):
        start, end = rng.spell()
        spells.insert(
            0,
            {
                "permno": rng.choice([3] * 6 + [*SECURITIES[1:], 98]),
                "indno": rng.choice([1, 1, 2, 3]),
                "mbrstartdt": make_date_string(start),
                "mbrenddt": make_date_string(end),
                "mbrflg": rng.often("REG", "reg", ""),
                "indfam": rng.choice([1, 2]),
            },
        )
    return rng.with_copies(spells)


def _make_accounts(rng: _EdgeCaseRandom) -> list[dict]:
    return [
        {
            "gvkey": f"0{company}",
            "datadate": date,
            "indfmt": industry_format,
            "consol": "C",
            "datafmt": "STD",
            "tic": rng.choice(["QAAAAA", "qaaaaa", "Q'ZZ", None]),
            "assets": rng.often(rng.uniform(1, 9)),
            "liabilities": rng.often(4.0),
        }
        for company in range(5)
        for date in rng.sample(DATES, 4)
        for industry_format in rng.choice([["INDL"], ["INDL", "FS"]])
    ]


def _make_links(rng: _EdgeCaseRandom) -> list[dict]:
    links = []
    for _ in range(40):
        start, end = rng.spell()
        security = rng.choice([2] * 6 + [*SECURITIES[:10], 97])
        links.append(
            {
                "gvkey": f"0{(security + rng.choice([0, 0, 2])) % 8}",
                "lpermno": rng.often(security),
                "linktype": rng.often("LC", "NR", "lc"),
                "linkprim": rng.often(rng.choice("PC"), "J", "P "),
                "linkdt": rng.often(start),
                "linkenddt": rng.often(end),
            }
        )
    return rng.with_copies(links)


def _make_trades(rng: _EdgeCaseRandom) -> list[dict]:
    # Timestamps include midnight and, on 8 March, a time in New York's daylight saving gap.
    days = [
        "2019-12-31",
        "2020-01-01",
        *(f"2020-03-{d:02}" for d in (2, 6, 7, 8, 9, 13, 16, 31)),
    ]
    trades = []
    for trade_id in range(240):
        date = rng.choice(days)
        amount = rng.often(rng.choice([0.0, 100.0, 100.0, 500.0]), -100.0)
        trades.append(
            {
                "trade_id": trade_id,
                "trade_ts": parse_timestamp(
                    f"{date}T{rng.choice(['00:00', '02:30', '23:59:59.999999'])}"
                ),
                "bus_dt": rng.often(day(date)),
                "fdate": day(date),
                "cusip": rng.choice(COLLATERAL),
                "trade_direction": rng.often(
                    rng.choice(["RECEIVED", "DELIVERED"]), "received"
                ),
                "bus_tenor_bin": rng.often("ON", "", "OPEN"),
                "rate": rng.often(rng.randint(-2, 8) / 4),
                "start_leg_amount": 0.0 if date == "2020-01-01" else amount,
            }
        )
    return rng.with_copies(trades)
