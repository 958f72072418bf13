import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count_distinct, lit

from aeromart.functions import dates, hashing, text
from aeromart.functions.columns import matching_labels
from aeromart.session import session_settings
from tests.support import make_df, values


def apply_to_values(spark, func, inputs, dtype="string"):
    df = make_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return [row[0] for row in df.select(func("value")).collect()]


def assert_maps(spark, func, cases, dtype="string"):
    assert (
        dict(zip(cases, apply_to_values(spark, func, cases, dtype), strict=True))
        == cases
    )


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_clean_code_trims_only_leading_and_trailing_spaces(spark):
    cases = {
        " aa ": "AA",
        "a a": "A A",
        "aa\t": "AA\t",
        " é": " É",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.clean_code, cases)


def test_numbers_are_truncated_toward_zero(spark):
    cases = {
        "-5.00": -5,
        "+12": 12,
        "7.9": 7,
        "-0.9": 0,
        "0945": 945,
        "2147483647.9": 2**31 - 1,
    }
    assert_maps(spark, text.parse_number, cases)


def test_malformed_and_overflowing_numbers_are_null(spark):
    invalid = [
        "",
        "NA",
        "1,234",
        "1e3",
        "1-2",
        "12.",
        ".5",
        "1\n",
        " 1",
        "١٢",
        "2147483648",
        None,
    ]
    assert_maps(spark, text.parse_number, dict.fromkeys(invalid))


def test_parse_number_preserves_bigint_precision(spark):
    cases = {"9223372036854775807.9": 2**63 - 1, "9223372036854775808": None}
    assert_maps(spark, lambda value: text.parse_number(value, "bigint"), cases)


def test_parse_integer_rejects_decimals_and_whitespace(spark):
    assert_maps(spark, text.parse_integer, {"+012": 12, "12.00": None, " 12 ": None})


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024-02-03 10:00",
        "7/4/2024",
        "0000-01-01",
        "2024",
        "",
    ]
    assert_maps(
        spark,
        text.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_every_cp1252_character_is_repaired(spark):
    original = bytes(range(1, 256)).decode("cp1252", errors="ignore")
    mojibake = original.encode("cp1252").decode("latin-1")
    assert_maps(spark, text.latin1_as_cp1252, {mojibake: original})


@pytest.mark.parametrize(
    ("encoding", "prefix"), [("UTF-8", "58bb119c"), ("UTF-16LE", "f34907bd")]
)
def test_hash_key_depends_on_encoding_but_ignores_case_and_padding(
    spark, encoding, prefix
):
    keys = apply_to_values(
        spark,
        lambda code: hashing.hash_key(code, encoding),
        ["AA", " aa ", "É✈𝔸", None],
    )
    assert keys[0] == keys[1]
    assert keys[0].startswith(prefix)
    assert keys[2:] == [hashlib.sha256("É✈𝔸".encode(encoding)).hexdigest(), None]


def test_only_row_hash_ignores_null_position(spark):
    df = make_df(
        spark, "a string, b string, c string", [("a", None, "b"), ("a", "b", None)]
    )
    hash_funcs = (hashing.row_hash, hashing.positional_hash, hashing.fingerprint)
    distinct_counts = df.agg(*[count_distinct(func(df.columns)) for func in hash_funcs])
    assert tuple(distinct_counts.first()) == (1, 2, 2)


def test_clock_time_formats_only_valid_hhmm_values(spark):
    valid = {0: "00:00:00", 5: "00:05:00", 945: "09:45:00", 2359: "23:59:00"}
    invalid = dict.fromkeys([2400, 1275, 60, -5, 2**31 - 1, None])
    assert_maps(spark, dates.clock_time, valid | invalid, "int")


def test_weeks_start_on_sunday(spark):
    df = make_df(spark, "day date", [(date(2024, 1, 7),)])
    attributes = df.select(*dates.calendar_attributes("day").values()).first()
    assert tuple(attributes) == (2024, 1, 1, "January", 7, 1, "Sunday", True)


@pytest.mark.parametrize(
    ("day", "start_month", "expected"),
    [
        (date(2024, 6, 30), 7, (2024, 4)),
        (date(2024, 7, 1), 7, (2025, 1)),
        (date(2024, 12, 31), 1, (2024, 4)),
        (date(2024, 1, 31), 2, (2024, 4)),
    ],
)
def test_fiscal_year_uses_ending_calendar_year(spark, day, start_month, expected):
    period = spark.range(1).select(
        *dates.fiscal_attributes(lit(day), start_month).values()
    )
    assert tuple(period.first()) == expected


@pytest.mark.parametrize("others", [[], [0, 202313, 202400], range(190001, 190100)])
def test_in_months_ignores_invalid_and_unmatched_months(spark, others):
    days = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
    ]
    df = make_df(spark, "day date", [(day,) for day in days])
    assert (
        values(df.filter(dates.in_months("day", [202402, *others])), "day") == days[3:]
    )
    assert values(df.filter(dates.in_months("day", [None, *others])), "day") == [None]


def test_timestamp_literal_ignores_session_time_zone(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            spark.range(1).select(dates.timestamp_literal(timestamp)).first()[0]
            == timestamp
        )


def test_matching_labels_preserves_order(spark):
    conditions = {"z": lit(True), "m": lit(None).cast("boolean"), "a": lit(True)}
    row = (
        spark.range(1).select(matching_labels(conditions), matching_labels({})).first()
    )
    assert tuple(row) == (["z", "a"], [])
