"""Column functions on small inline rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skuline.functions import (
    concat_key,
    haversine_distance,
    natural_key,
    normalize_availability,
    normalize_currency,
    parse_feed_time,
    parse_price,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    whole_number,
    width_bucket,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    assert one_col(spark, ["12", "+7", "-3", "n/a", "", "123x", "1.5", None], whole_number) == [12, 7, -3, None, None, None, None, None]


def test_parse_price(spark):
    got = one_col(spark, ["$1,299.97", " $5.97 ", "7.97 USD", "1.299,00", "10-15", "-9.97", "N/A", "1.2.3", "", None, "12.005"], parse_price)
    assert got == [Decimal("1299.97"), Decimal("5.97"), Decimal("7.97"), Decimal("1.30"), Decimal("1015.00"),
                   Decimal("9.97"), None, None, None, None, Decimal("12.01")]


def test_currency_and_availability(spark):
    assert one_col(spark, ["usd", " USD", "", None, "eur"], normalize_currency) == ["USD", " USD", "USD", "USD", "EUR"]
    assert one_col(spark, ["InStock", "", None, "In Stock "], normalize_availability) == ["instock", None, None, "in stock "]


def test_parse_feed_time(spark):
    got = one_col(spark, ["2024-03-01 10:00:00", " 2024-03-01T10:00:00.123456Z ", "2024-03-01", "03/01/2024 10:00",
                          "1709287200", "", None, "2024-02-30"], parse_feed_time)
    assert got == [dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10, 0, 0, 123456), dt.datetime(2024, 3, 1),
                   None, None, None, None, None]


def test_natural_key(spark):
    df = spark.createDataFrame([("", "s1", "u1"), (None, "", "u2"), ("", "", ""), (" ", "s", "u")], "p string, s string, u string")
    assert [r[0] for r in df.select(natural_key("p", "s", "u")).collect()] == ["s1", "u2", None, " "]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", "b", "c"), (None, "b", None)], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert keys[0] == "7b193b3d33184464106f41ddf733783b"  # md5 of 'a-b-c'
    assert len(keys[1]) == 32
    # without a separator ('ab','c') and ('a','bc') collide
    df2 = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    assert len({r[0] for r in df2.select(concat_key(F.col("x"), F.col("y"))).collect()}) == 1


def test_safe_math(spark):
    df = spark.createDataFrame([(None, None, 2), (1, None, None), (4, 2, 1)], "a int, b int, c int")
    rows = df.select(safe_add("a", "b", "c"), safe_subtract("a", "b", "c"), safe_divide("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(2, -2, None), (1, 1, None), (7, 1, 2.0)]
    df0 = spark.createDataFrame([(5, 0)], "a int, b int")
    assert df0.select(safe_divide("a", "b")).first()[0] is None


def test_width_bucket(spark):
    got = one_col(spark, [-1.0, 0.0, 49.99, 50.0, 499.99, 500.0, 900.0], lambda c: width_bucket(c, 0, 500, 10), "double")
    assert got == [0, 1, 1, 2, 10, 11, 11]


def test_haversine(spark):
    # one degree along a meridian
    df = spark.createDataFrame([(40.0, -75.0, 41.0, -75.0)], "a double, b double, c double, d double")
    mi, km = df.select(haversine_distance("a", "b", "c", "d"), haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 69 and round(km) == 111
    same = spark.createDataFrame([(10.0, 10.0, 10.0, 10.0)], "a double, b double, c double, d double")
    assert same.select(haversine_distance("a", "b", "c", "d")).first()[0] == 0.0


def test_url_parts(spark):
    urls = ["https://shop.example:8080/p/x/1?utm_source=mail&utm_medium=cpc#top", "shop.example/p/y",
            "android-app://app.example/https/shop.example/p/z", "https://shop.example?store=5", "bare.example", None]
    hosts = one_col(spark, urls, url_host)
    assert hosts == ["shop.example:8080", "shop.example", "app.example", "shop.example", "bare.example", None]
    paths = one_col(spark, urls, url_path)
    # only http(s):// is removed before the path is cut, so the app scheme leaves a leading slash
    assert paths == ["p/x/1", "p/y", "/app.example/https/shop.example/p/z", "", "bare.example", None]
    assert one_col(spark, urls, lambda c: url_parameter(c, "utm_source")) == ["mail", None, None, None, None, None]
    assert one_col(spark, urls, lambda c: url_parameter(c, "source")) == ["mail", None, None, None, None, None]
    assert one_col(spark, ["x?utm_medium=&a=1"], lambda c: url_parameter(c, "utm_medium")) == [None]
