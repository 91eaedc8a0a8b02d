"""Write empty copies of the input tables and copies with edge-case rows appended.

All appended rows, including the deliberately malformed files, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schema import FEATURES
from tests.builders import (
    INFINITY,
    NAN,
    day,
    make_leaf,
    make_model,
    make_sale,
    series,
    make_stump,
)

EDGE_CASE_KEYS = (
    " padded ",
    " ",
    'say "hi", twice',
    "two\nlines",
    "cr\rlf\r\n",
    "NA",
    "null",
    "007",
    "7",
    "#1",
    "a\\b",
)
# By code point the first sorts before the second; in UTF-16 it sorts after.
EDGE_CASE_KEYS += ("\uff21", "\U0001f34e")

_FIRST_ID = 10**12
_ID_COLUMNS = {
    "daily_sales": "record_id",
    "sales_updates": "update_id",
    "sales_uploads": "upload_id",
    "saved_models": "model_id",
    "planner_forecasts": "forecast_id",
    "planned_drivers": "plan_id",
    "sku_costs": "cost_id",
    "cost_scenarios": "scenario_id",
    "lineitem": "l_orderkey",
}
_MISSING_KEY_OVERRIDES = [
    {name: value} for name in ("store_id", "sku_id") for value in ("", None)
] + [{"date": None}]

_EDGE_CASE_FILES = (
    None,
    None,
    "",
    "\ufeff",
    "\ndate,store_id,sku_id,sales\n2023-01-01,s,k,1",
    "date,store_id,sku_id,sales",
    'date,store_id,sku_id,"sales\n2023-01-01,s,k,1',
    "date, store_id,sku_id,sales\n2023-01-01,s,k,1",
    '\ufeff"sales",sales,note,note,,date,sku_id,store_id\r\n\r\n'
    "1,x,a,b,c,2023-01-01,007,s\r\n2,x,,,,2023-01-01,7,s\r\n",
    "date,store_id,sku_id,sales,price,on_promo,holiday\n"
    '2023-01-01,s,"a ""b"", c",-1.5,NaN,1.0,-0\n'
    '2023-01-01,s,12" pan,+.5,n/a,,NULL\n'
    '2023-01-01,s,"open,1,1,0,0\n'
    '2023-01-01,s,"shut"early,1,1,0,0\n'
    "2023-02-29,s,k,1,1,0,0\n2023-1-1,s,k,1,1,0,0\n0000-01-01,s,k,1,1,0,0\n"
    '2023-01-01,,k,1,1,0,0\n2023-01-01,s,"",1,1,0,0\n2023-01-01,NA,null,1,1,0,0\n'
    "2023-01-01,s,k, 1,1,0,0\n2023-01-01,s,k,1e999,1,0,0\n2023-01-01,s,k,1,1d,0,0\n"
    "2023-01-01,s,k,1,1,2,0\n2023-01-01,s,k,1,1,0,0.5\n2023-01-01,s,k,1,1,0,0,\n \n"
    "2023-01-01,s,7,3,1,0,0\n2023-01-01,s,7,4,1,0,0",
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    edge_case_rows = _make_edge_case_rows(random.Random(1))
    for name, id_column in _ID_COLUMNS.items():
        source = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            row | {id_column: _FIRST_ID + index}
            for index, row in enumerate(edge_case_rows[name])
        ]
        if name in ("daily_sales", "sales_updates"):
            rows += rows[::9] + rows[:1] * 500
        random.Random(2).shuffle(rows)
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in _ID_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    skus = [
        *EDGE_CASE_KEYS,
        "k",
        "constant",
        "zero",
        "blank",
        "single",
        "holes",
        "large",
        "unknown",
    ]
    late_evening = datetime.combine(day(60), time(23, 30))
    arrivals = [
        {"received_at": late_evening + timedelta(hours=hours)} for hours in range(48)
    ]
    return {
        "daily_sales": [row | rng.choice(arrivals) for row in _make_sales(rng)],
        "sales_updates": [
            row | rng.choice(arrivals) for row in _make_updates(rng, skus)
        ],
        "sales_uploads": [
            {"content": content, "uploaded_at": late_evening}
            for content in _EDGE_CASE_FILES + _EDGE_CASE_FILES[-1:]
        ],
        "saved_models": [
            model | {"saved_at": late_evening} for model in _make_models(rng, skus)
        ],
        "planner_forecasts": _make_forecasts(rng, skus),
        "planned_drivers": [
            make_sale(
                rng.randint(98, 112),
                None,
                sku_id=rng.choice(skus),
                on_promo=rng.choice([1, 2, None]),
                price=price,
            )
            for price in [1.0, None, NAN, INFINITY] * 50
        ],
        "sku_costs": [
            {
                "sku_id": rng.choice([*skus, "", None]),
                "valid_from": rng.choice([day(1), day(95), day(102), None]),
            }
            | _make_costs(rng, [0.0, -1.0, 0.5, 4.0, 20.0, NAN, INFINITY, None])
            for _ in range(60)
        ],
        "cost_scenarios": [
            {"scenario_name": "odd"} | _make_costs(rng, [0.0, -1.0, 3.0])
            for _ in range(4)
        ],
        "lineitem": [
            _make_order_line(rng, rng.choice(arrivals)["received_at"])
            for _ in range(40)
        ],
    }


def _make_sales(rng: random.Random) -> list[dict]:
    def sample_sales(length: int, level: float = 20) -> list[float]:
        return [
            level + rng.randint(-25, 25) + rng.choice([0, 0.125]) for _ in range(length)
        ]

    rows = [
        row
        for sku in (*EDGE_CASE_KEYS, "k")
        for row in series(sample_sales(100), sku_id=sku)
    ]
    rows += series(sample_sales(86), store_id="short") + series(
        sample_sales(87), store_id="just"
    )
    rows += series(sample_sales(40), every=9, store_id="t")
    rows += series([0.1] * 100, sku_id="constant") + series([0.0] * 100, sku_id="zero")
    rows += series([None, NAN, INFINITY], sku_id="blank") + series(
        [5], sku_id="single", price=None
    )
    rows += series(
        [
            None,
            *sample_sales(60),
            NAN,
            *sample_sales(28),
            -INFINITY,
            *sample_sales(8),
            None,
        ],
        sku_id="holes",
    )
    rows += series(sample_sales(100, level=1e6), sku_id="large")
    for row in rng.sample(rows, 400):
        row |= rng.choice(
            [
                {"on_promo": 1, "price": 1.5},
                {"holiday": 1},
                {"on_promo": 2},
                {"price": 0.0},
            ]
        )
    corrections = [make_sale(50, value) for value in sample_sales(300)] + [
        make_sale(100, 9, price=NAN, holiday=None)
    ]
    return (
        rows
        + corrections
        + [make_sale(1, 1) | override for override in _MISSING_KEY_OVERRIDES]
    )


def _make_updates(rng: random.Random, skus: list[str]) -> list[dict]:
    rows = [
        make_sale(
            rng.randint(90, 104),
            sales,
            sku_id=rng.choice(skus[::2]),
            withdrawn=rng.choice([True, False, None]),
        )
        for sales in [3.0, 40.0, -1.0, NAN, None] * 30
    ]
    return [
        *rows,
        make_sale(1, 5, sku_id="single", withdrawn=True),
        *(make_sale(1, 1) | override for override in _MISSING_KEY_OVERRIDES),
    ]


def _make_models(rng: random.Random, skus: list[str]) -> list[dict]:
    def make_random_model(sku: str) -> dict:
        trees = [
            make_stump(
                rng.randrange(17), rng.uniform(0, 12), rng.gauss(0, 5), rng.gauss(0, 5)
            )
            for _ in range(8)
        ]
        return make_model(
            rng.sample(FEATURES, 17),
            *trees,
            sku_id=sku,
            scale=[2.0] * 17,
            base_score=5.0,
        )

    return [
        *map(make_random_model, skus[2:] * 2),
        make_model(FEATURES, make_leaf(-1.0), make_leaf(0.5), sku_id="7"),
    ]


def _make_forecasts(rng: random.Random, skus: list[str]) -> list[dict]:
    rows = [
        make_sale(
            rng.randint(60, 106),
            None,
            store_id=rng.choice("sssstu"),
            sku_id=rng.choice(skus),
        )
        | {
            "forecast": forecast,
            "issued_on": rng.choice([day(10), day(62), day(91), day(200), None]),
        }
        for forecast in [0.0, 2.5, 3.5, 10.0, 21.25, 33.0, -8.0, NAN, INFINITY, None]
        * 300
    ]
    return rows + [rows[0] | override for override in _MISSING_KEY_OVERRIDES]


def _make_order_line(rng: random.Random, shipped_at: datetime) -> dict:
    amount_columns = ("l_quantity", "l_extendedprice", "l_discount")
    keys = {
        "l_suppkey": rng.choice([-1, 7, None]),
        "l_partkey": 1,
        "l_shipdate": shipped_at,
    }
    return keys | {
        name: rng.choice([2.0, 0.0, -3.0, NAN, None]) for name in amount_columns
    }


def _make_costs(rng: random.Random, values: list[float | None]) -> dict:
    return {
        name: rng.choice(values)
        for name in ("unit_cost", "unit_price", "holding_cost", "stockout_cost")
    }
