"""Small test extracts. All data is synthetic, including the malformed text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.feeds import FEEDS, Feed

_VALIDITY = "valid_from date32, valid_to date32, is_current bool"
SCHEMAS = {
    "bronze_customers": "customer_id string, country string, ingestion_date date32",
    "bronze_products": "stock_code string, description string, unit_price string, "
    "ingestion_date date32",
    "bronze_orders": "invoice_no string, stock_code string, quantity string, invoice_date string, "
    "customer_id string, ingestion_date date32, ingestion_hour int32",
    "landing_files": "file_id int64, feed string, ingestion_date date32, ingestion_hour int32, "
    "delivered_at timestamp[us], header_text string",
    "landing_lines": "line_id int64, file_id int64, line_text string",
    "description_reviews": "review_id int64, description string, is_operational bool",
    "product_rulings": "ruling_id int64, stock_code string, ingestion_date date32, "
    "description string, unit_price string",
    "archive_dim_customer": f"customer_key int64, customer_id string, country string, {_VALIDITY}",
    "archive_dim_product": "product_key int64, stock_code string, description string, "
    f"unit_price double, {_VALIDITY}",
    "archive_dim_date": "date_key int64, calendar_date date32",
    "archive_fact_orders": "order_key int64, invoice_no string, customer_key int64, "
    "product_key int64, date_key int64, quantity int32, unit_price double, revenue double, "
    "is_cancellation bool",
    "events": "event_id int64, ts timestamp[us], user_id int64, event_type string",
}

BLANK_VALUES = [None, "", "  "]
CUSTOMER_IDS = [*map(str, range(1, 25)), " 1", "2 ", "3\t", "4\xa0", *BLANK_VALUES]
COUNTRIES = [
    "Peru",
    "Peru",
    "PERU",
    " Peru ",
    "Unknown",
    "Côte, du Nord",
    "日本",
    *BLANK_VALUES,
]
STOCK_CODES = [
    *(f"P{number}" for number in range(1, 25)),
    "p1",
    " p2 ",
    "P3\t",
    "é1",
    "É1",
    *BLANK_VALUES,
]
DESCRIPTIONS = [
    *(
        "MUG",
        "Mug",
        " MUG ",
        'TRAY 7", BOXED',
        "BOWL",
        "茶 JUG",
        "123",
        "#LAMP",
        "damaged box",
    ),
    *("damaged", " Wet/Rusty ", "CHECK", "check\t", *BLANK_VALUES),
]
PRICES = [
    *("2.5", "2.50", " 25e-1\t", "+3", "3.", ".5", "7.25", "11", "0", "-0.0", "-1.5"),
    *("2,45", "NaN", "Infinity", "1e999", "1.5f", "0x10", "1_0", "٣", *BLANK_VALUES),
]
INVOICES = [
    *map(str, range(100, 140)),
    "C100",
    "C101",
    "C102",
    " C103",
    "c104",
    "100 ",
    *BLANK_VALUES,
]
QUANTITIES = [
    *(["1", "2", "3", "12"] * 6),
    *("+3", " 2\t", "007", "0", "-1", "-2147483648", "2147483647", "2147483648"),
    *("1.0", "1e2", "two", "٣", "\x012", *BLANK_VALUES),
]
INVOICE_TIMESTAMPS = [
    *(
        f"{month}/{day}/2024 9:05"
        for month in (1, 2, 3)
        for day in (1, 2, 5, 6, 21, 28, 29)
    ),
    *(
        "02/01/2024 09:05",
        "12/31/2023 23:59",
        "3/5/2024 23:59",
        "3/6/2024 0:00",
        "1/1/2034 0:00",
    ),
    *("10/10/1582 1:00", "12/31/1969 23:59", "12/31/9999 23:59", "3/10/2024 2:30"),
    *(
        "2/30/2024 9:05",
        "2/29/2023 9:05",
        "13/1/2024 9:05",
        "2/1/2024 24:00",
        "2/1/24 9:05",
    ),
    *(
        "2/1/2024 9:5",
        "2/1/2024 9:05:00",
        " 2/1/2024 9:05",
        "2024-02-01 09:05",
        *BLANK_VALUES,
    ),
]
DAYS = [date(2023, 11, 1), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
DAYS += [date(2024, 2, 28) + timedelta(days=offset) for offset in range(5)]


def write_extract(folder: Path, **tables: list[tuple]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema_str in SCHEMAS.items():
        schema = pa.schema([tuple(field.split()) for field in schema_str.split(", ")])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_landing_file(
    landing: Path,
    feed: Feed,
    file_id: int,
    lines: list[str],
    day: date,
    hour: int = 0,
    delivered_at: str = "20240310080000",
    header: str | None = None,
) -> None:
    """Write one CSV file to its partition in the landing zone."""
    partition_path = (
        f"ingestion_date={day}/ingestion_hour={hour}/delivered_at={delivered_at}"
    )
    folder = landing / f"feed={feed.name}/{partition_path}/file_id={file_id}"
    folder.mkdir(parents=True)
    text = "\n".join([feed.header if header is None else header, *lines, ""])
    (folder / "rows.csv").write_text(text, encoding="utf-8")


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables from small pools of mostly edge cases to force duplicates and conflicts."""
    rng = random.Random(seed)
    tables = {
        "bronze_customers": [
            (*row, day) for day in DAYS for row in _generate_customers(rng)
        ],
        "bronze_products": [
            (*row, day) for day in DAYS for row in _generate_products(rng)
        ],
        "bronze_orders": [
            (*row, day, hour)
            for day in DAYS[3:7]
            for hour in (2, 10)
            for row in _generate_orders(rng, seed)
        ],
        "description_reviews": [
            (review_id, rng.choice(DESCRIPTIONS), rng.choice([True, False, None]))
            for review_id in range(30)
        ],
        "events": _random_rows(
            rng,
            300,
            [1, 2],
            [
                None,
                *(
                    datetime(1969, 10, 1, 23) + timedelta(days=9 * step)
                    for step in range(30)
                ),
            ],
            [None, *range(6)],
            ["view", "view", "view", "view ", None],
        ),
    }
    tables |= _generate_landing_tables(rng, seed) | _generate_archive_tables(rng)
    domains = STOCK_CODES, [None, *DAYS], DESCRIPTIONS, PRICES
    rulings = [
        (ruling_id, *map(rng.choice, domains))
        for ruling_id in rng.sample(range(999), 600)
    ]
    return tables | {"product_rulings": rulings}


def _random_rows(rng: random.Random, count: int, *domains: list) -> list[tuple]:
    return [tuple(rng.choice(domain) for domain in domains) for _ in range(count)]


def _generate_customers(rng: random.Random) -> list[tuple]:
    return [
        ("torn", "Peru"),
        ("torn", None),
        *_random_rows(rng, 25, CUSTOMER_IDS, COUNTRIES),
    ]


def _generate_products(rng: random.Random) -> list[tuple]:
    conflicting = [("TORN", "VASE", price) for price in ("1", "1", rng.choice(PRICES))]
    valid = [(f"S{i}", f"DISH {i}", rng.choice(PRICES[:8])) for i in range(4)]
    return [
        ("NOTE", "found", "1"),
        *conflicting,
        *valid,
        *_random_rows(rng, 35, STOCK_CODES, DESCRIPTIONS, PRICES),
    ]


def _generate_orders(rng: random.Random, seed: int) -> list[tuple]:
    """Sample order lines from a fixed pool so that many are duplicated across loads."""
    pool_rng = random.Random(seed)
    codes = [
        *STOCK_CODES,
        "TORN",
        "torn",
        "NOTE",
        "NOWHERE",
        *(["S0", "S1", "S2", "S3"] * 12),
    ]
    customers = [*CUSTOMER_IDS, "torn", "nowhere", *(["1"] * 10)]
    return rng.choices(
        _random_rows(
            pool_rng, 1200, INVOICES, codes, QUANTITIES, INVOICE_TIMESTAMPS, customers
        ),
        k=200,
    )


def _format_csv_line(rng: random.Random, values: tuple) -> str:
    fields = [value or "" for value in values]
    fields = rng.choice([fields] * 8 + [fields[:-1], [*fields, "surplus", ""]])
    return ",".join(_format_csv_field(rng, field) for field in fields)


def _format_csv_field(rng: random.Random, text: str) -> str:
    is_quoted = set(text) & set('",') or rng.random() < 0.1
    return '"' + text.replace('"', '\\"') + '"' if is_quoted else text


def _generate_landing_tables(rng: random.Random, seed: int) -> dict[str, list[tuple]]:
    generators = {
        "customers": _generate_customers,
        "products": _generate_products,
        "orders": lambda _: _generate_orders(rng, seed),
    }
    delivery_times = [
        datetime(2024, 3, 10, 2, 30, 0, micros) for micros in (0, 0, 50_000, 500_000)
    ]
    days = [date(2024, 1, 15), DAYS[3], DAYS[5], date(2024, 3, 9)]
    files = [(0, "returns", days[0], 0, delivery_times[0], "A,B")]
    file_lines = [(0, "a,b"), (999, "of,an,unlisted,file")]
    for feed in FEEDS:
        headers = [
            *([feed.header] * 10),
            None,
            feed.header.lower(),
            "\N{BOM}" + feed.header,
        ]
        for day, hour, delivered_at, header in _random_rows(
            rng, 9, days, [2, 10], delivery_times, headers
        ):
            file_id = len(files) * rng.choice([1, -1])
            files.append((file_id, feed.name, day, hour, delivered_at, header))
            lines = ["", " \t"]
            if rng.random() < 0.8:
                lines += [feed.header, '""', ","]
                lines += [
                    _format_csv_line(rng, row) for row in generators[feed.name](rng)
                ]
            file_lines += [(file_id, line) for line in lines]
    lines = [(3 * i, *file_line) for i, file_line in enumerate(file_lines)]
    return {"landing_files": files, "landing_lines": lines}


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    keys = [None, *range(-1, 60)]
    natural_keys = [None, "", *"abcdefghijklmnop"]
    flags = [True, False, None]
    days = [None, *(date(2022, 1, day) for day in range(1, 12))]
    amounts = [None, 0.0, -0.0, 1.5, 3.0, float("nan")]
    customers = _random_rows(
        rng, 60, keys, natural_keys, ["Peru", None], days, days, flags
    )
    facts = _random_rows(
        rng, 200, keys, ["1"], keys, keys, keys, [None, 0, 2], amounts, amounts, flags
    )
    return {
        "archive_dim_customer": customers + customers[:3],
        "archive_dim_product": _random_rows(
            rng, 40, keys, natural_keys, ["MUG"], [1.5], days, days, flags
        ),
        "archive_dim_date": [(key, days[1]) for key in [*range(50), 7]],
        "archive_fact_orders": facts + facts[:5],
    }
