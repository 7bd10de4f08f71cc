"""Synthetic test data for a small retail chain.

The regular series have a known weekend lift and price response. The remaining rows cover edge cases that
the jobs must handle: duplicates, nulls, gaps, short and constant series, unknown IDs and malformed lines.
"""

import csv
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import SCHEMAS

FIRST_DAY = date(2012, 12, 22)
DAYS = [FIRST_DAY + timedelta(offset) for offset in range(560)]
SALES_DAYS = DAYS[10:500]
HOLDOUT = SALES_DAYS[-28:]
WIDE_DAYS = DAYS[:190]
REGULAR_SERIES = list(product(["CA_1", "TX_1", "NV_5"], ["A_10", "A_9", "B_1", "É_1"]))

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_WIDE_LABELS = [
    *(f"d_{day_number}" for day_number in range(1, len(WIDE_DAYS) + 1)),
    "d_9000",
]
_WIDE_SCHEMA = "item_id STRING, dept_id STRING, store_id STRING, " + ", ".join(
    f"{d} BIGINT" for d in _WIDE_LABELS
)


def _get_arrow_schema(table_name: str) -> pa.Schema:
    fields = [
        field.split() for field in SCHEMAS.get(table_name, _WIDE_SCHEMA).split(", ")
    ]
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )


def append_input_file(data_dir: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    schema = _get_arrow_schema(table_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables and return their directory."""
    for table_name, rows in tables.items():
        append_input_file(data_dir, table_name, rows)
    return str(data_dir)


def write_raw_files(raw_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the three raw CSV exports with their columns reversed, and return their directory."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name, stem in {
        "sales_wide": "sales",
        "retail_calendar": "calendar",
        "sell_prices": "sell_prices",
    }.items():
        header = [
            column.replace("snap_ca", "snap_CA")
            for column in _get_arrow_schema(name).names
        ]
        rows = [
            ["NaN" if value != value else value for value in row]
            for row in tables[name]
        ]
        with open(
            raw_dir / f"{stem}.csv", "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file).writerows(
                [*reversed(row), "extra"] for row in [header, *rows]
            )
    return str(raw_dir)


def get_week_id(day: date) -> int:
    year, week = divmod((day - FIRST_DAY).days // 7, 52)
    return 201301 + 100 * year + week


def _get_price(item: str, day: date) -> float:
    return 3.0 if ((day - FIRST_DAY).days // 21 + len(item)) % 3 else 2.0


def _sample_demand(rng: np.random.Generator, level: float, item: str, day: date) -> int:
    return int(
        rng.poisson(
            level * (1.9 if day.weekday() >= 5 else 1.0) * 3 / _get_price(item, day)
        )
    )


def _make_calendar() -> list[tuple]:
    events = {
        0: ('Fair, "Grand"', "Festival", None, None),
        11: (None, None, "Relay", "Games"),
        23: ("Cup", "Games", "Vigil", "Civic"),
        31: (None, "Civic", None, None),
    }
    return [
        (
            day,
            f"d_{n + 1}",
            get_week_id(day),
            "sunday" if n == 50 else f"{day:%A}",
            n % 7 + 1,
            day.month,
            day.year,
        )
        + events.get(n % 40, (None,) * 4)
        + (int(day.day <= 10), int(5 <= day.day <= 15), day.day % 2)
        for n, day in enumerate(DAYS)
        if n not in (60, 200)
    ]


def _make_daily_sales(rng: np.random.Generator) -> list[tuple]:
    def sample(days: list[date], level: float = 4.0, item: str = "") -> dict:
        return {day: _sample_demand(rng, level, item, day) for day in days}

    series = {
        key: sample(SALES_DAYS, 0.4 * 1.5**index, key[1])
        for index, key in enumerate(REGULAR_SERIES)
    }
    series |= {
        ("CA_1", "constant"): dict.fromkeys(SALES_DAYS, 5),
        ("CA_1", "all zero"): dict.fromkeys(SALES_DAYS, 0),
        ("CA_1", "all null"): dict.fromkeys(SALES_DAYS[-70:]),
        ("CA_1", "one row"): {SALES_DAYS[100]: 7},
        ("CA_1", "three rows"): dict(zip(SALES_DAYS[-31:-28], [1, 2, 3])),
        ("CA_1", "a fifth zero"): dict(
            zip(SALES_DAYS[-10:], [0, 0, 1, 2, 3, 4, 5, 6, 7, 9])
        ),
        ("CA_1", "returns"): {
            day: units - 7 for day, units in sample(SALES_DAYS[-150:]).items()
        },
        ("TX_1", "ended"): sample(SALES_DAYS[:400]),
        ("TX_1", "363 rows"): sample(SALES_DAYS[-392:]),
        ("TX_1", "364 rows"): sample(SALES_DAYS[-393:]),
        ("TX_1", "gaps"): sample(
            [day for day in SALES_DAYS if day.day not in range(9, 19)]
        ),
        ("TX_1", "recent null"): sample(SALES_DAYS) | {SALES_DAYS[-30]: None},
        ("TX_1", "holdout null"): sample(SALES_DAYS)
        | {HOLDOUT[3]: None, HOLDOUT[-2]: None, SALES_DAYS[90]: None},
        ("TX_1", "sold out"): sample(SALES_DAYS, 9)
        | dict.fromkeys(SALES_DAYS[300:312], 0)
        | {SALES_DAYS[350]: 400},
        ("TX_1", "unpriced"): sample(SALES_DAYS),
        ("TX_1", "planned price only"): sample(SALES_DAYS),
        ("TX_41", "A_9"): sample(SALES_DAYS),
        ("WI_1", "A_9"): sample(SALES_DAYS[-90:]),
        ("ca_1", ""): sample(SALES_DAYS[-90:]),
    }
    rows = [
        (*key, day, units, datetime.combine(day + timedelta(1), time(2)))
        for key, sales_by_day in series.items()
        for day, units in sales_by_day.items()
        if day != SALES_DAYS[250]
    ]
    return rows + rows[::50] + rows[-1:] * 300


def _make_sales_wide(rng: np.random.Generator) -> list[tuple]:
    def make_row(store: str, item: str, dept: str | None, level: float) -> tuple:
        return (
            item,
            dept,
            store,
            *[_sample_demand(rng, level, item, day) for day in WIDE_DAYS],
            999,
        )

    rows = [
        make_row(store, item, "FOODS_3", 2.0 + 3 * index)
        for index, (store, item) in enumerate(REGULAR_SERIES)
    ]
    rows += [
        make_row("CA_1", "half filed", "FOODS_3", 3),
        make_row("TX_1", "half filed", None, 3),
        make_row("TX_41", "A_9", "FOODS_3", 3),
        ("b", "FOODS_30", "CA_1", *[-1, 3] * 95, 0),
        ("a", "FOODS_30", "CA_1", *[None, 2] * 95, 0),
        ("all null", "FOODS_3", "CA_1", *[None] * 191),
    ]
    return rows + rows[:2]


def _make_sell_prices(series_keys: set[tuple]) -> list[tuple]:
    overrides = {20: None, 21: float("nan"), 30: 0.0, 40: 999.99}
    rows = [
        (
            store,
            item,
            get_week_id(day),
            (
                overrides.get(week, _get_price(item, day))
                if store == "TX_1"
                else _get_price(item, day)
            ),
        )
        for store, item in sorted(series_keys)
        for week, day in enumerate(DAYS[::7])
        if item != "unpriced"
        and week not in (1, 2, 13, 73)
        and (item != "planned price only" or week > 71)
    ]
    return rows + rows[::40]


def _make_issued_forecasts(
    rng: np.random.Generator, series_keys: set[tuple]
) -> list[tuple]:
    runs = [("central", offset) for offset in (-56, -28, 0, 14, 28)] + [
        ("planner", -28),
        ("planner", 0),
        ("new", 28),
    ]
    edge_values = [None, float("nan"), float("inf"), float("-inf"), -0.4]
    rows = [
        (
            model,
            HOLDOUT[0] + timedelta(offset),
            *key,
            HOLDOUT[0] + timedelta(offset + step),
            forecast,
        )
        for (model, offset), key, step in product(
            runs, sorted(series_keys | {("CA_1", "never sold")}), range(28)
        )
        for draw in [rng.integers(300)]
        for forecast in [
            edge_values[draw] if draw < len(edge_values) else round(rng.gamma(3, 2), 2)
        ]
        if draw != len(edge_values)
    ]
    return rows + rows[::60]


def _make_sales_reports(rng: np.random.Generator) -> list[tuple]:
    def get_arrival_time(day: date, delay_days: int = 1) -> datetime:
        return datetime.combine(day + timedelta(delay_days), time(23, 30))

    last_day, next_day = SALES_DAYS[-1], DAYS[500]
    reports = [
        (
            *key,
            day,
            _sample_demand(rng, 1.2 * 1.5**index, key[1], day),
            get_arrival_time(day),
            None,
        )
        for index, key in enumerate(REGULAR_SERIES)
        for day in DAYS[500:530]
    ]
    reports += [
        ("CA_1", "A_9", next_day, 40, get_arrival_time(next_day, 9), "recount"),
        (
            "CA_1",
            "A_9",
            next_day,
            41,
            get_arrival_time(next_day, 9),
            "same arrival, written later",
        ),
        (
            "CA_1",
            "A_9",
            next_day,
            42,
            get_arrival_time(next_day, 2),
            "written last, arrived earlier",
        ),
        (
            "CA_1",
            "A_9",
            next_day,
            None,
            get_arrival_time(next_day, 20),
            "invalid, so it replaces nothing",
        ),
        ("CA_1", "constant", last_day, 5, get_arrival_time(last_day), "unchanged"),
        (
            "CA_1",
            "all zero",
            SALES_DAYS[40],
            -2,
            get_arrival_time(last_day),
            "long ago",
        ),
        ("TX_1", "holdout null", HOLDOUT[-2], 0, get_arrival_time(last_day), ""),
        ("TX_1", "gaps", date(2014, 3, 12), 3, get_arrival_time(last_day), "x" * 5000),
        ("TX_1", "new item", next_day, 1, get_arrival_time(next_day), None),
        (" CA_1", "A_9", next_day, 1, get_arrival_time(next_day), None),
        (None, "A_9", next_day, 1, get_arrival_time(next_day), None),
        ("CA_1", None, None, None, get_arrival_time(next_day), None),
        ("CA_1", "A_9", date(2040, 1, 1), 0, get_arrival_time(next_day), None),
    ]
    rows = [(report_id, *report) for report_id, report in enumerate(reports)]
    return rows + rows[::9] + rows[-1:] * 3


def _make_stock_counts(series_keys: set[tuple]) -> list[tuple]:
    on_hand = [12, None, -3, 9999, 0]
    on_order = [0, 20, None]
    lead_days = [3, 14, None, 0, -1, 22, 2**31 - 1]
    rows = [
        (
            *key,
            day,
            on_hand[value_index % 5],
            on_order[value_index % 3],
            lead_days[value_index % 7],
        )
        for series_index, key in enumerate(sorted(series_keys))
        for value_index, day in enumerate(
            DAYS[440 + series_index : 510 : 3 + series_index % 7], series_index
        )
    ]
    return rows + rows[::10]


def _make_csv_lines() -> list[tuple]:
    # Some of these lines are intentionally malformed.
    sales_header = "d_189,item_id,remark,store_id,d_2,d_195,d_9000,d_189"
    prices_header = "sell_price,wm_yr_wk,store_id,item_id"
    files = {
        (1, "sales"): [
            sales_header,
            '4,A_9,"a, ""b""",CA_1,1,,7,ignored',
            '"5","A_9",,"CA_1",1,-3,7,',
            "",
            sales_header,
            '1,"x,""y""",,CA_1,1,9223372036854,,',
            "1,A_9,,CA_1,1,9223372036854775808,7,",
            "1,A_9,,CA_1,1,1,n/a,",
            "+1,A_9,,CA_1,1,1,7,",
            " 1,A_9,,CA_1,1,1,7,",
            "1,,,CA_1,1,1,7,",
            '1,A_9,"open,CA_1,1,1,7,',
            "1,A_9,,CA_1,1",
        ],
        (2, "sales"): [
            "store_id,item_id,dept_id,d_189,d_230",
            "CA_1,A_9,FOODS_3,6,007",
            "TX_1,B_1,,,2",
        ],
        (3, "sales"): ["item_id,d_20", "A_9,1"],
        (4, "prices"): [
            prices_header,
            "2.50,201302,CA_1,A_10",
            '"2.75",201302,CA_1,A_10',
            ",201305,CA_1,A_10",
            "4,201499,CA_1,fresh",
            prices_header,
            *(
                f"{price},201305,CA_1,A_10"
                for price in ['"2,49"', ".5", "5.", "1e3", "-1", "1.2.3", "٣"]
            ),
            "1,99999999999999999999,CA_1,A_10",
            "1,,CA_1,A_10",
            'x,201305,"",A_10',
            "1,201305,CA_1,A_10,",
            '1,201305,CA"1,A_10',
            '1,201305,"CA"_1,A_10',
        ],
        (5, "prices"): [
            "store_id,item_id,wm_yr_wk,sell_price,store_id",
            "TX_1,A_9,201321,3,x",
            "CA_1,fresh,201499,5,",
        ],
        (6, "prices"): ["store_id,item_id,wm_yr_wk", "CA_1,A_9,201305"],
    }
    rows = [
        (*file_key, line_no, text)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        *rows,
        (4, "prices", 25_000, "9,201306,NV_5,B_1"),
        (7, "prices", 2, "no,header,at,all"),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables deterministically, with their rows shuffled."""
    rng = np.random.default_rng(5)
    daily_sales = _make_daily_sales(rng)
    wide_sales = _make_sales_wide(rng)
    series_keys = {row[:2] for row in daily_sales}
    state_by_store = {
        "CA_1": "CA",
        "TX_1": "TX",
        "NV_5": "NV",
        "TX_41": None,
        "WI_1": "WI",
    }
    tables = {
        "daily_sales": daily_sales,
        "sales_wide": wide_sales,
        "retail_calendar": _make_calendar(),
        "stores": [(store, state, None) for store, state in state_by_store.items()],
        "sell_prices": _make_sell_prices(series_keys),
        "issued_forecasts": _make_issued_forecasts(rng, series_keys),
        "sales_reports": _make_sales_reports(rng),
        "csv_lines": _make_csv_lines(),
        "stock_counts": _make_stock_counts(series_keys),
    }
    return {
        name: [rows[index] for index in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }
