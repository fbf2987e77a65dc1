"""Edge-case tests for column expressions."""

from datetime import date, datetime

from pitchlake.functions.expressions import literal
from pitchlake.functions.ratios import ratio, rounded_ratio
from pitchlake.functions.seasons import season_label, season_start_year
from pitchlake.functions.text import normalise_name, full_name, strip_leading_comma
from pitchlake.functions.typed_text import utc_timestamp
from pitchlake.operators.rows import create_literal_df
from tests.samples import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, collect_rows, settings


def assert_column_results(spark, schema, columns, cases):
    """Check column expressions against cases that list input values, then expected outputs."""
    input_df = create_literal_df(
        spark, [case[: -len(columns)] for case in cases], schema
    )
    assert_rows_equal(input_df.select("*", *columns), cases)


def test_season_starts_on_july_first(spark):
    cases = [
        (date(1999, 7, 1), 1999, "99/0"),
        (date(2000, 6, 30), 1999, "99/0"),
        (date(2009, 8, 1), 2009, "9/10"),
        (date(2023, 12, 31), 2023, "23/24"),
        (None, None, None),
    ]
    assert_column_results(
        spark, "day date", [season_start_year("day"), season_label("day")], cases
    )


def test_ratios_round_half_up_without_floating_point_error(spark):
    cases = [
        (57, 200, 0.29),
        (1, 8, 0.13),
        (-1, 8, -0.13),
        (124_999_999_999, 10**12, 0.12),
        (1, 0, None),
        (None, 3, None),
    ]
    assert_column_results(spark, "a bigint, b bigint", [rounded_ratio("a", "b")], cases)


def test_ratio_is_null_for_non_positive_denominator(spark):
    cases = [(1, 4, 0.25), (1, 0, None), (1, -2, None)]
    assert_column_results(spark, "a bigint, b bigint", [ratio("a", "b")], cases)


def test_literals_round_trip_through_sql(spark):
    values = (
        *EDGE_CASE_TEXTS,
        "it's",
        -7,
        2**40,
        0.1,
        1e-300,
        date(2012, 2, 29),
        [[1], [2, 3]],
    )
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [values]


def test_full_names_are_not_trimmed(spark):
    cases = [(" Ana", "Ost ", " Ana Ost "), ("", "Ost", " Ost"), (None, "Ost", None)]
    assert_column_results(
        spark, "first_name string, last_name string", [full_name()], cases
    )


def test_normalise_name_preserves_accents_tabs_and_inner_spaces(spark):
    assert_column_results(
        spark,
        "name string",
        [normalise_name("name")],
        [("  ÉMET  B ", "émet  b"), ("\tЖ", "\tж")],
    )


def test_strips_only_one_leading_comma_and_ascii_whitespace(spark):
    cases = [
        (", \t\nx, y", "x, y"),
        (",,x", ",x"),
        (" ,x", " ,x"),
        (",\xa0x", "\xa0x"),
        (",", ""),
    ]
    assert_column_results(spark, "text string", [strip_leading_comma("text")], cases)


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    cases = [
        ("2014-06-30", datetime(2014, 6, 30)),
        (" 2099-12-31 23:59:59 ", datetime(2099, 12, 31, 23, 59, 59)),
        *(
            (text, None)
            for text in ("", "2014", "2014-6-3", "2013-02-29", "30/06/2014", None)
        ),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_column_results(spark, "text string", [utc_timestamp("text")], cases)
