"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime, timedelta

from dateutil.easter import easter
from pyspark.sql.functions import col, lit

from starmart.functions import clock, dates, text
from starmart.operators.cleaning import with_text_time, with_utc_time
from starmart.operators.stacking import create_literal_df
from starmart.plans.calendar import build_date_dimension, build_hour_dimension
from starmart.rules import NOT_APPLICABLE, LoadRules
from tests.comparing import collect_sorted_tuples


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = create_literal_df(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_clean_text(spark):
    missing = [None, "", " ", "\t", "nan", "None", " NaT\n", text.WHITE_SPACE]
    expected = dict.fromkeys(missing, NOT_APPLICABLE) | {
        " Cali\n": "Cali",
        "\xa0a  b\x1f": "a  b",
        "NaN": "NaN",
        "none": "none",
        "à": "à",
    }
    assert evaluate_column_function(spark, text.clean_text, expected) == expected


def test_replace_blank_leaves_other_text_unchanged(spark):
    expected = dict.fromkeys([None, "", " "], NOT_APPLICABLE)
    expected |= {value: value for value in ("  ", "\t", "nan", " Cali\n")}
    assert evaluate_column_function(spark, text.replace_blank, expected) == expected


def test_whole_number(spark):
    invalid = [
        None,
        "",
        "x",
        "nan",
        "3.5",
        "1e3",
        "1.000.000",
        "12-3",
        "- 3",
        "\xa03",
        str(2**63),
    ]
    expected = dict.fromkeys(invalid) | {
        "3": 3,
        " 003\n": 3,
        "+3.00": 3,
        "-1": -1,
        "0" * 50 + "7": 7,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    assert evaluate_column_function(spark, text.whole_number, expected) == expected


def test_words_ignore_case_and_accents(spark):
    expected = {None: [], "¡VÍA 12 cerrada!": ["via", "cerrada"], "vía": ["via"]}
    assert evaluate_column_function(spark, text.words, expected) == expected


def test_invalid_time_returns_null_instead_of_midnight(spark):
    invalid = [
        None,
        "",
        " ",
        "24:00:00",
        "12:60:00",
        "8:00:00",
        "08:00",
        "08:00:00\n",
        "08:00:00.",
    ]
    expected = dict.fromkeys(invalid) | {
        "00:30:00": datetime(2024, 9, 8, 0, 30),
        "23:59:59.5": datetime(2024, 9, 8, 23, 59, 59, 500_000),
    }
    date_col = lit(date(2024, 9, 8))
    assert (
        evaluate_column_function(
            spark,
            lambda time_col: clock.try_combine_date_time(date_col, time_col),
            expected,
        )
        == expected
    )


def test_minutes_between_ignores_dst_in_session_time_zone(spark):
    start = lit("2024-09-07 23:30:00").cast("timestamp_ntz")
    expected = {
        datetime(2024, 9, 8, 0, 30): 60,
        datetime(2024, 9, 8, 1, 30, 30): 120.5,
        datetime(2024, 9, 7, 23, 30): 0,
        datetime(2024, 9, 7, 23, 29): None,
        None: None,
    }
    actual = evaluate_column_function(
        spark, lambda end: clock.minutes_between(start, end), expected, "timestamp_ntz"
    )
    assert actual == expected


def test_timestamp_strings_are_converted_to_utc(spark):
    instant = datetime(2024, 3, 5, 1, 30, 0, 250_000)
    expected = dict.fromkeys(
        [None, "", "ayer", "2024-13-05 01:30:00", "2024-02-30", "2024"]
    ) | {
        "2024-03-04 20:30:00.250000-05:00": instant,
        "2024-03-05T01:30:00.250000Z": instant,
        "2024-03-05 01:30:00.250000": instant,
        " 2024-03-05 07:00:00.25+0530 ": instant,
        "2024-03-04 20:30:00.25-05": instant,
        "2024-09-08 00:30": datetime(2024, 9, 8, 0, 30),
        "2024-03-05": datetime(2024, 3, 5),
    }
    df = create_literal_df(spark, zip(expected, expected), "given string, text string")
    assert {row.given: row[1:] for row in with_utc_time(df, "text").collect()} == {
        raw: (ts, ts and ts.date(), ts and ts.hour) for raw, ts in expected.items()
    }


def test_database_time_types_are_converted_to_strings(spark):
    day = date(2024, 3, 4)
    intervals = [(day, timedelta(hours=25, seconds=0.5)), (day, None)]
    interval_df = create_literal_df(
        spark, intervals, "d date, t interval day to second"
    )
    assert collect_sorted_tuples(with_text_time(interval_df, "d", "t")) == [
        (day, None),
        (date(2024, 3, 5), "01:00:00.5"),
    ]
    timestamp_df = create_literal_df(
        spark, [(day, datetime(1970, 1, 1, 8, 5))], "d date, t timestamp_ntz"
    )
    assert collect_sorted_tuples(with_text_time(timestamp_df, "d", "t")) == [
        (day, "08:05:00")
    ]


def test_easter_sunday_matches_dateutil_for_gregorian_years(spark):
    expected = {year: easter(year) for year in range(1583, 4100)}
    assert (
        evaluate_column_function(spark, dates.easter_sunday, expected, "int")
        == expected
    )


def test_date_dimension_attributes(spark):
    (row,) = build_date_dimension(
        spark, LoadRules(date(2024, 2, 5), date(2024, 2, 5))
    ).collect()
    assert row[1:8] == (2024, 2, 5, 0, 1, 36, 29)
    assert row[8:] == ("February", "Monday", "05/02/2024", False, NOT_APPLICABLE, False)


def test_holidays_on_same_date_are_merged_into_one_row(spark):
    dates_df = build_date_dimension(spark)
    holiday_names = dict(
        collect_sorted_tuples(
            dates_df.filter("is_Holiday AND year = 2025"), "date", "holiday"
        )
    )
    assert dates_df.count() == 1096
    assert " ".join(f"{day:%m-%d}" for day in holiday_names) == (
        "01-01 01-06 03-24 04-17 04-18 05-01 06-02 06-23 06-30 "
        "07-20 08-07 08-18 10-13 11-03 11-17 12-08 12-25"
    )
    assert holiday_names[date(2025, 6, 30)] == "Sagrado Corazón; San Pedro y San Pablo"


def test_extra_holidays_are_merged_with_public_holidays(spark):
    extra = [
        (date(2024, 4, 19), "Cierre"),
        (date(2024, 12, 25), "Cierre"),
        (date(2030, 1, 2), "x"),
    ]
    holidays_df = build_date_dimension(spark, LoadRules(extra_holidays=extra)).filter(
        "is_Holiday"
    )
    holiday_names = dict(collect_sorted_tuples(holidays_df, "date", "holiday"))
    assert len(holiday_names) == holidays_df.count() == 18 + 19 + 17
    assert (holiday_names[extra[0][0]], holiday_names[extra[1][0]]) == (
        "Cierre",
        "Cierre; Navidad",
    )


def test_hour_labels(spark):
    default_rows = build_hour_dimension(spark).collect()
    six_hour_rows = build_hour_dimension(spark, clock.SIX_HOUR_BANDS).collect()
    assert default_rows[4] == (4, "Amanecer (04:00 - 05:59)", "Nocturno")
    assert default_rows[5] == (5, "Amanecer (04:00 - 05:59)", "AM")
    assert default_rows[18] == (18, "Atardecer (18:00 - 19:59)", "PM")
    assert six_hour_rows[11] == (11, "Manana (06-11)", "AM")
    assert six_hour_rows[19] == (19, "Noche (18-23)", "Nocturno")
    null_hour_result = evaluate_column_function(
        spark, lambda hour: clock.band_label(hour, clock.DAY_PERIODS), [None], "int"
    )
    assert null_hour_result == {None: NOT_APPLICABLE}
