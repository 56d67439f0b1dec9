"""Test parsers, date arithmetic and key generation. The malformed values are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_rows
from tillhouse.functions import dates
from tillhouse.functions.keys import row_hash, version_key
from tillhouse.functions.lists import isin_sql
from tillhouse.functions.parsing import parse_invoice_time, parse_price, parse_quantity
from tillhouse.functions.text import (
    is_blank,
    is_cancellation,
    is_operational,
    normalise_code,
)
from tillhouse.quality.deliveries import field_count
from tillhouse.session import temporary_settings

CASES = {
    parse_quantity: {
        "12": 12,
        " +3\t": 3,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.0", "1e2", "two", "٣", "\x012", "", None]),
    },
    parse_price: {
        "2.50": 2.5,
        " 25e-1 ": 2.5,
        ".5": 0.5,
        "-3.": -3.0,
        **dict.fromkeys(
            ["2,45", "NaN", "Infinity", "1e999", "1.5f", "0x10", ".", "", None]
        ),
    },
    parse_invoice_time: {
        "2/14/2024 7:22": datetime(2024, 2, 14, 7, 22),
        "02/29/2024 07:22": datetime(2024, 2, 29, 7, 22),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2/29/2023 7:22", "13/1/2024 7:22", "2/1/2024 24:00", "2/1/2024 7:60"]
        ),
        **dict.fromkeys(
            ["2/1/24 7:22", " 2/1/2024 7:22", "2/1/2024 7:22\n", "2/1/2024 7:22:00"]
        ),
        **dict.fromkeys(["2024-02-01 07:22", "", None]),
    },
    normalise_code: {
        " k12b ": "K12B",
        "é1": "É1",
        "k1\t": "K1\t",
        "  ": "",
        None: None,
    },
    is_blank: {None: True, "": True, "  ": True, "\t": False, "x": False},
    is_operational: {
        " Wet Damaged ": True,
        "damaged box": False,
        "check\t": False,
        None: False,
    },
    is_cancellation: {"C17": True, "c17": False, "17C": False, None: None},
    field_count: {"a": 1, ",,": 3, '"a,b",c': 2, '"a\\",b",': 2, '"",""': 2},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    df = create_df(spark, "text string", [(text,) for text in CASES[function]])
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            dict(collect_rows(df.select("text", function(F.col("text")))))
            == CASES[function]
        )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59), datetime(2024, 3, 1, 0, 0)]
    df = create_df(spark, "time timestamp", [(timestamp,) for timestamp in timestamps])
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        date_keys = collect_rows(df.select(dates.date_key(dates.utc_day("time"))))
    assert date_keys == [(19691231,), (20240301,)]


def test_load_ids_preserve_order_and_round_trip(spark):
    loads = list(
        product([date(1969, 1, 1), date(2024, 1, 1)], [-(2**31), -1, 0, 23, 2**31 - 1])
    )
    load_id = dates.encode_load_id()
    df = create_df(
        spark, "ingestion_date date, ingestion_hour int", loads[::-1]
    ).orderBy(load_id)
    assert (
        collect_rows(
            df.select(dates.decode_load_date(load_id), dates.decode_load_hour(load_id))
        )
        == loads
    )


def test_row_hash_distinguishes_null_positions(spark):
    rows = list(product([None, "", "a"], repeat=3))
    df = create_df(spark, "x string, y string, z string", rows)
    assert len(set(collect_rows(df.select(row_hash("x", "y", "z"))))) == len(rows)


def test_version_keys_are_never_negative(spark):
    versions_df = spark.range(1000).withColumn("valid_from", F.lit(date(2024, 1, 1)))
    assert versions_df.where(version_key("id") < 0).isEmpty()


def test_isin_sql_treats_values_as_literals(spark):
    values = ["it's", "back\\slash", "') OR true OR ('"]
    df = create_df(spark, "text string", [(text,) for text in [*values, "other"]])
    assert collect_rows(df.where(isin_sql("text", values))) == [
        (text,) for text in values
    ]
    assert df.where(isin_sql("text", [])).isEmpty()
