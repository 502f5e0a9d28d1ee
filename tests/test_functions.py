"""Tests for scalar column functions."""

import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from tests.support import collect_tuples
from trendlake.functions.fields import (
    WHITE_SPACE,
    extract_feed_country,
    strip_whitespace,
    parse_integer,
)
from trendlake.functions.metrics import engagement_rate
from trendlake.functions.text import parse_tags, extract_words
from trendlake.functions.times import parse_trending_date, parse_iso_timestamp, utc_date


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_outputs(column_fn, expected):
        texts = spark.range(1).select(explode(lit(list(expected))).alias("text"))
        assert dict(collect_tuples(texts.select("text", column_fn("text")))) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_outputs
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_integer(check):
    valid_cases = {"12": 12, " 012.0 ": 12, "+7": 7, "-9223372036854775808": -(2**63)}
    invalid_inputs = ["12.5", "1,204", "3.4K", "12\n", "", "9223372036854775808", None]
    check(parse_integer, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        lambda text: parse_integer(text, "int"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_parse_trending_date_expects_day_before_month(check):
    valid_cases = {
        "68.31.12": date(2068, 12, 31),
        "69.01.01": date(1969, 1, 1),
        "16.29.02": date(2016, 2, 29),
        "18.2.1": date(2018, 1, 2),
    }
    check(
        parse_trending_date,
        valid_cases
        | dict.fromkeys(["17.11.14", "17.14.11x", "2017-11-14", "17.29.02"]),
    )


def test_parse_iso_timestamp_defaults_to_utc(check):
    timestamp = datetime(2017, 11, 13, 17, 13, tzinfo=UTC)
    valid_cases = {
        "2017-11-13 17:13": timestamp,
        "2017-11-13T19:13+02:00": timestamp,
        "2017-11-13T17:13:00.000000999Z": timestamp,
        "2017-11-13": timestamp.replace(hour=0, minute=0),
    }
    check(
        parse_iso_timestamp,
        valid_cases | dict.fromkeys(["17:13:01", "Nov 13 2017", "2017-11-13T17:13:60"]),
    )


def test_parse_iso_timestamp_accepts_extra_formats(check):
    expected = {"Nov 13 2017": datetime(2017, 11, 13, tzinfo=UTC), "soon": None}
    check(lambda text: parse_iso_timestamp(text, ["MMM d yyyy"]), expected)


def test_utc_date_before_and_after_1970(check):
    expected = {
        "1969-12-31T23:59:59.999999": date(1969, 12, 31),
        "2024-01-01": date(2024, 1, 1),
    }
    check(lambda text: utc_date(parse_iso_timestamp(text)), expected)


def test_strip_whitespace_matches_python_strip(check):
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    texts = [f"{WHITE_SPACE}a b{WHITE_SPACE}", WHITE_SPACE, "a\N{ZERO WIDTH SPACE}"]
    check(strip_whitespace, {text: text.strip() for text in texts})


def test_extract_feed_country_from_file_name(check):
    check(
        extract_feed_country,
        {"USvideos_1.csv": "US", "usvideos.csv": None, "USAvideos.csv": None},
    )


def test_parse_tags_and_extract_words(check):
    check(parse_tags, {' "A b" |a B||[NONE]|x"y|c': ["a b", 'x"y', "c"], "": []})
    check(
        extract_words, {"Héllo, नारि https://example.org/x 24": ["héllo", "नारि", "24"]}
    )


def test_engagement_rate_neither_overflows_nor_divides_by_zero(spark):
    counts = spark.sql(f"""FROM VALUES (200, 20, 2, 3), (0, 1, 1, 1), (5, NULL, 1, 1),
                        ({2**62}, {2**62}, {2**62}, 0)
            AS counts(views, likes, dislikes, comment_count)""")
    assert collect_tuples(counts.select(engagement_rate())) == [
        (12.5,),
        (None,),
        (None,),
        (200.0,),
    ]
