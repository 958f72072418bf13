from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from aeromart.operators import cleanse, derive
from aeromart.operators.cleanse import Conversion
from tests.support import to_multiset, collect_multiset, make_df, values

CONVERSIONS = [
    Conversion("n", "number", "int", ignored=":"),
    Conversion("d", "day", "date"),
    Conversion("t", "text", "string", max_length=3),
]


def collect_first_column(df):
    return [row[0] for row in df.collect()]


def make_string_df(spark, *items):
    return make_df(spark, "v string", [(item,) for item in items])


def test_blanks_and_null_tokens_become_null(spark):
    df = make_string_df(spark, "", "  ", " na ", " 5", None)
    assert collect_first_column(cleanse.blank_to_null(df, ["v"], ["NA"])) == [
        None,
        None,
        None,
        " 5",
        None,
    ]


def test_flag_is_set_only_when_value_starts_with_one(spark):
    df = make_string_df(spark, "1.00", " 1", "10", "0.00", "", "2", None)
    assert collect_first_column(cleanse.clean_flags(df, ["v"])) == [1, 1, 1, 0, 0, 0, 0]


def test_unparseable_numbers_become_null(spark):
    assert collect_first_column(
        cleanse.clean_numeric(make_string_df(spark, " -5.00 ", "1-2"), ["v"])
    ) == [-5, None]


def test_null_when_preserves_value_if_condition_is_null(spark):
    df = make_df(spark, "v int, flag int", [(1, 1), (2, 0), (3, None)])
    assert collect_first_column(cleanse.null_when(df, col("flag") == 1, ["v"])) == [
        None,
        2,
        3,
    ]


def test_defaults_fill_nulls_and_missing_columns(spark):
    result = cleanse.fill_defaults(
        make_df(spark, "v int", [(None,), (2,)]), {"v": 0, "hub": False}
    )
    assert collect_multiset(result) == to_multiset([(0, False), (2, False)])


def test_resolve_columns_maps_aliases_and_adds_missing_optional_columns(spark):
    df = make_df(spark, "CARRIER string", [("AA",)])
    result = cleanse.resolve_columns(
        df, {"code": ["unique", "carrier"]}, {"tail": "int"}
    )
    assert result.dtypes == [("code", "string"), ("tail", "int")]
    with pytest.raises(ValueError, match="origin"):
        cleanse.resolve_columns(df, {"origin": ["from"]})


def test_load_window_filters_only_when_both_bounds_are_set(spark):
    days = [date(2024, 7, day) for day in (1, 2, 3, 4)]
    df = make_df(spark, "day date", [(day,) for day in days])
    assert (
        values(cleanse.filter_load_window(df, "day", days[1], days[2]), "day")
        == days[1:3]
    )
    assert values(cleanse.filter_load_window(df, "day", days[1], None), "day") == days
    with pytest.raises(ValueError, match="after its end"):
        cleanse.filter_load_window(df, "day", days[2], days[1])


def test_conversion_records_an_error_per_invalid_field(spark):
    rows = [
        (" 09:45", "2024-02-29", " abc "),
        ("", None, ""),
        ("9999999999", " x", "abcd"),
    ]
    result = cleanse.convert_types(
        make_df(spark, "n string, d string, t string", rows), CONVERSIONS
    )
    errors = [
        ("n", "9999999999", "OVERFLOW"),
        ("d", " x", "BAD_DATE"),
        ("t", "abcd", "TOO_LONG"),
    ]
    assert result.collect() == [
        (945, date(2024, 2, 29), "abc", []),
        (None, None, "", []),
        (None, None, "abcd", errors),
    ]


def test_conversion_raises_on_invalid_value_in_fail_mode(spark):
    df = make_df(
        spark, "n string, d string, t string", [("1", "", ""), ("1e3", "", "")]
    )
    assert values(cleanse.convert_types(df, CONVERSIONS, "null"), "number") == [None, 1]
    assert cleanse.convert_types(df.limit(1), CONVERSIONS, "fail").collect() == [
        (1, None, "")
    ]
    with pytest.raises(Exception, match="BAD_NUMBER"):
        cleanse.convert_types(df, CONVERSIONS, "fail").collect()


@pytest.mark.parametrize(
    ("lenient", "flags"), [(False, [1, 0, 0, 0, 0]), (True, [1, 0, 1, 1, 0])]
)
def test_on_time_flag(spark, lenient, flags):
    cases = [(14, 0), (15, 0), (None, 0), (0, None), (0, 1)]
    df = make_df(spark, "delay int, cancelled int", cases)
    result = derive.flag_on_time(df, "delay", "cancelled", 15, null_as_zero=lenient)
    assert collect_first_column(result.select("is_on_time")) == flags


def test_derives_binary_hash_key_and_timestamp_clock_time(spark):
    df = make_df(spark, "code string, hhmm int", [("aa", 945)])
    keyed_df = derive.with_hash_key(df, "code", "key", binary=True)
    row = derive.with_clock_time(keyed_df, {"time": "hhmm"}, as_timestamp=True).first()
    assert (len(row.key), row.key.hex()[:8]) == (32, "58bb119c")
    assert row.time == datetime(1970, 1, 1, 9, 45)
