from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filingforge.functions import contexts
from filingforge.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from filingforge.functions.text import split_comma_list, normalize_nfkc
from tests.support.compare import collect_rows


def evaluate(spark, texts, expression, column="text"):
    df = spark.createDataFrame(pa.table({column: pa.array(list(texts), pa.string())}))
    return dict(collect_rows(df.select(column, expression.alias("result"))))


def check(spark, expression, valid, invalid=(), column="text"):
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate(spark, expected, expression, column) == expected


def test_parse_decimal(spark):
    valid = {
        "123": "123",
        " 12\t": "12",
        "\n\x0b1\x0c\r": "1",
        "+5": "5",
        ".5": "0.5",
        "5.": "5",
        "1.e2": "100",
        "1.23455": "1.2346",
        "-0.00005": "-0.0001",
        "0.00004999": "0",
        "1E-2": "0.01",
        "0" * 50 + "7": "7",
        "9" * 34: "9" * 34,
        "0e400": "0",
        "1e-2000000000": "0",
        "1" + "0" * 60 + "e-60": "1",
    }
    invalid = [
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1,234",
        "1_000",
        "0x10",
        "1 2",
        "12abc",
        "1d",
        "NaN",
        "inf",
        "－",
        "△123",
        "１２３",
        "　12",
        "12\u2028",
        "\x0112",
        "9" * 35,
        "9" * 34 + ".99995",
        "1e34",
        "1e2147483647",
    ]
    check(
        spark,
        parse_decimal("text"),
        {text: Decimal(value) for text, value in valid.items()},
        invalid,
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.sets(
        st.from_regex(
            r"[+-]?[0-9]{1,36}(\.[0-9]{0,8})?(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_parse_decimal_rounding_matches_exact_arithmetic(spark, texts):
    rounded = {
        text: Decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200)
        )
        for text in texts
    }
    expected = {
        text: value if value.copy_abs() < 10**34 else None
        for text, value in rounded.items()
    }
    assert evaluate(spark, texts, parse_decimal("text")) == expected


def test_parse_integer_rounds_half_away_from_zero_without_double_rounding(spark):
    valid = {
        "12.5": 13,
        "-12.5": -13,
        "0.49996": 0,
        "1e3": 1000,
        " 87": 87,
        "9223372036854775807.4": 2**63 - 1,
    }
    check(spark, parse_integer("text"), valid, ["9223372036854775807.5", "1,0", "#4"])
    check(
        spark, parse_integer("text", "int"), {"-2147483648": -(2**31)}, ["2147483648"]
    )


def test_parse_date(spark):
    valid = [
        "2024-01-05",
        "2024-1-5",
        "2024/01/05",
        " 2024-01-05\n",
        "2024-01-05 10:00",
        "2024/1/5T23:59:59.5",
    ]
    invalid = [
        "",
        "2024",
        "2024-01",
        "20240105",
        "2024-01/05",
        "24-01-05",
        "2024-02-30",
        "0000-01-05",
        "2024-01-05x",
        "2024-01-05 25:00",
        "2024-01-05T",
        "２０２４-01-05",
        "epoch",
        "today",
        "infinity",
    ]
    check(spark, parse_date("text"), dict.fromkeys(valid, date(2024, 1, 5)), invalid)


def test_parse_timestamp_ignores_session_timezone(spark):
    valid = ["2024-03-10 02:30", "2024-3-10 2:30", " 2024-03-10   02:30\t"]
    invalid = [
        "",
        "2024-03-10",
        "2024-03-10 02:30:15",
        "2024-03-10T02:30",
        "2024/03/10 02:30",
        "2024-03-10 24:00",
    ]
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    # The test timestamp falls in this time zone's daylight saving time gap.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check(
            spark,
            parse_timestamp("text"),
            dict.fromkeys(valid, datetime(2024, 3, 10, 2, 30)),
            invalid,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_context_id_parsing(spark):
    offsets = {"CurrentYearDuration": 0, "Prior4YearInstant_NonConsolidatedMember": -4}
    check(
        spark,
        contexts.year_offset(),
        offsets,
        ["Prior5YearInstant", "FilingDate", "currentyear"],
        "context_id",
    )
    period_kinds = {"XDuration_YInstant": "Duration", "DurationInstant": "Instant"}
    check(
        spark,
        contexts.period_kind(),
        period_kinds,
        ["X_Duration", "Instant\n", ""],
        "context_id",
    )
    segments = {
        "X_A_NonConsolidatedMember_B": "A_B",
        "X_NonConsolidatedMembers": "NonConsolidatedMembers",
        "X__": "_",
    }
    check(
        spark,
        contexts.segment(),
        segments,
        ["X", "X_", "X_NonConsolidatedMember"],
        "context_id",
    )


def test_width_and_case_folding(spark):
    check(
        spark,
        normalize_nfkc("text"),
        {"ＨＤ　ﾃﾞｰﾀ｡㈱。ｶ。ﾞ": "HD データ。(株)。カ。゙", "": ""},
    )
    check(spark, normalize_nfkc("text", lower=True), {"ＥＳＧ Reit": "esg reit"})


def test_split_comma_list(spark):
    check(
        spark,
        split_comma_list("text"),
        {" a, b ,,a": ["a", "b"], " , ": [], "a，b,\tc d": ["a，b", "\tc d"]},
    )
