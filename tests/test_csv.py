"""Tests for CSV ingestion. All malformed records are synthetic."""

import gzip
import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from pitchlake.entities import GAME_EVENTS, Entity
from pitchlake.operators.rows import create_literal_df
from pitchlake.plans import jobs
from pitchlake.plans.load import publish_raw
from pitchlake.scratch import materialize
from pitchlake.sources import csv_files
from pitchlake.sources.csv_records import (
    MALFORMED_SCHEMA,
    RECORD_SCHEMA,
    find_malformed_records,
    read_records,
    parse_valid_records,
)
from pitchlake.sources.csv_schemas import detect_entity
from tests.samples import csv_line
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_reference_rows,
    get_physical_plan,
    query_duckdb,
    collect_rows,
    settings,
)

NOTES = Entity(
    "notes", {"no": "bigint", "text": "string", "day": "date", "share": "double"}
)


def create_records_df(spark, *bodies):
    rows = [
        (i, "notes", "f.csv", date(2012, 4, 1), i, body)
        for i, body in enumerate(bodies)
    ]
    return create_literal_df(spark, rows, RECORD_SCHEMA)


def test_parsing_preserves_field_values(spark):
    cases = {
        '-1,"a,""b""\nc",2012-02-29,-0.5': (-1, 'a,"b"\nc', date(2012, 2, 29), -0.5),
        '"7", 5" tall\\,"",3': (7, ' 5" tall\\', None, 3.0),
        ",,,": (None, None, None, None),
        "-9223372036854775808,,,": (-(2**63), None, None, None),
        '1,"' + '""' * 100_000 + '",,': (1, '"' * 100_000, None, None),
    }
    assert_rows_equal(
        parse_valid_records(create_records_df(spark, "header", *cases), NOTES),
        cases.values(),
    )


def test_accepts_only_valid_calendar_dates(spark):
    years = (1900, 2011, 2012)
    date_strings = [
        f"{y}-{month:02}-{day:02}"
        for y in years
        for month in range(14)
        for day in range(33)
    ]
    calendar_dates = {
        date(year, 1, 1) + timedelta(offset) for year in years for offset in range(366)
    }
    valid_dates = {str(day): day for day in calendar_dates if day.year in years}
    records_df = create_records_df(
        spark, "header", *(f",,{text}," for text in date_strings)
    )
    assert_rows_equal(
        parse_valid_records(records_df, NOTES).select("day"),
        [(day,) for day in valid_dates.values()],
    )
    assert_rows_equal(
        find_malformed_records(records_df, NOTES).select("body"),
        [(f",,{text},",) for text in date_strings if text not in valid_dates],
    )


def test_every_record_is_loaded_or_quarantined_with_first_error(spark, lake):
    expected_errors = {
        '1,"open,,': ("bad_quoting", None),
        '1,"' + "never closed " * 20_000: ("bad_quoting", None),
        'x,"closed"early': ("bad_quoting", None),
        "x,a,": ("field_count", None),
        "": ("field_count", None),
        " 1,a,tbd,": ("bad_value", "no"),
        '"1\n",a,,': ("bad_value", "no"),
        "9223372036854775808,a,,": ("bad_value", "no"),
        "1,a,2011-02-29,": ("bad_value", "day"),
        "1,a,2011-2-1,": ("bad_value", "day"),
        "1,a,,NaN": ("bad_value", "share"),
    }
    assert publish_raw(
        lake, NOTES, create_records_df(spark, "header", "1,a,,", *expected_errors)
    ) == len(expected_errors)
    error_table = lake.errors("notes", "malformed", MALFORMED_SCHEMA)
    errors_df = error_table.read().select("body", "reason", "column_name")
    assert_rows_equal(
        errors_df, [(body, *error) for body, error in expected_errors.items()]
    )
    assert_rows_equal(lake.raw(NOTES).read(), [(1, "a", None, None)])

    assert publish_raw(lake, NOTES, create_records_df(spark, "header", "2,b,,")) == 0
    assert_rows_equal(error_table.read(), [])
    assert_rows_equal(lake.raw(NOTES).read(), [(2, "b", None, None)])


def test_missing_file_preserves_table_and_header_only_file_empties_it(spark, lake):
    publish_raw(lake, NOTES, create_records_df(spark, "header", "1,a,,"))
    with pytest.raises(FileNotFoundError, match="notes"):
        publish_raw(lake, NOTES, create_records_df(spark))
    assert_rows_equal(lake.raw(NOTES).read(), [(1, "a", None, None)])
    publish_raw(lake, NOTES, create_records_df(spark, "header"))
    assert_rows_equal(lake.raw(NOTES).read(), [])


def test_inferred_schema_parses_source_records(spark):
    records_df = create_records_df(
        spark,
        "id,big,day,seen at,mixed,blank",
        f"1,{10**18},2012-01-31,2012-01-31,1,",
        "-2,3,,2012-01-31 23:00:00,2012-01-31,",
        "too,short",
    )
    entity = detect_entity(records_df, "notes")
    assert (
        " ".join(entity.columns.values())
        == "bigint double date timestamp string string"
    )
    assert_rows_equal(
        parse_valid_records(records_df, entity).select("id", "big", "seen at"),
        [(1, 1e18, datetime(2012, 1, 31)), (-2, 3.0, datetime(2012, 1, 31, 23))],
    )
    with pytest.raises(ValueError, match="header"):
        detect_entity(records_df, "absent")


def test_inferred_schema_loads_all_records_with_matching_field_count(
    spark, medium_data
):
    checked_rows = get_reference_rows(
        medium_data, "checked_records", "entity, reason, fields[2]"
    )
    expected = [
        (c,)
        for e, reason, c in checked_rows
        if e == "games" and reason in (None, "bad_value")
    ]
    loaded_df = jobs.load_with_detected_schema(spark, medium_data)
    assert_rows_equal(loaded_df.select("competition_id"), expected)


def test_loading_csv_folder_matches_records_table(spark, medium_data, tmp_path):
    files_query = (
        "SELECT file_name, list(body ORDER BY record_no) FROM csv_records GROUP BY ALL"
    )
    for name, bodies in query_duckdb(medium_data, files_query).fetchall():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(body + "\n" for body in bodies).encode())
    loaded_df = jobs.load_game_events_csv(spark, str(tmp_path))
    assert_matches_reference(loaded_df, medium_data, "load_game_events_csv")
    assert_matches_reference(
        jobs.load_clubs_csv(spark, str(tmp_path)), medium_data, "load_clubs_csv"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_file_splits(
    spark, tmp_path, small_groups_are_hot, line_end
):
    rng = random.Random(2)

    def random_field():
        return csv_line(["".join(rng.choices('a,"\n', k=rng.randrange(6)))])

    bodies = [
        ",".join([random_field(), rng.choice(['5" tall', ""]), random_field()])
        for _ in range(400)
    ]
    (tmp_path / "2012-05-01").mkdir()
    (tmp_path / "2012-05-01" / "notes-1.csv").write_bytes(
        line_end.join(bodies).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_records(spark, str(tmp_path)).orderBy("record_id")
    expected = [("notes", date(2012, 5, 1), body) for body in bodies]
    assert collect_rows(records_df.select("entity", "delivered_on", "body")) == expected


def test_reads_multiline_records_among_quoted_lines_across_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LINES_PER_STRETCH", 7)
    sample_bodies = ['1,"a,b"'] * 6 + [
        "2,plain",
        '3,""',
        '4,"a\nb"',
        '5,"a\n""\nb\n","c\nd"',
    ]
    bodies = random.Random(3).choices(sample_bodies, k=300)
    (tmp_path / "notes.csv").write_text("\n".join(bodies))
    records_df = read_records(spark, str(tmp_path)).orderBy("record_id")
    assert [record.body for record in records_df.collect()] == bodies


def round_trip_record_bodies(spark, folder, bodies):
    (folder / "notes.csv").write_text("\n".join(bodies))
    return [
        row.body
        for row in read_records(spark, str(folder)).orderBy("record_id").collect()
    ]


def test_large_multiline_record_is_not_split(spark, tmp_path):
    inner_lines = "\n".join(f"{i},looks like a record,," for i in range(25_000))
    bodies = ["no,text,day,share", f'1,"{inner_lines}",,', "2,b,,"]
    assert round_trip_record_bodies(spark, tmp_path, bodies) == bodies


@pytest.mark.parametrize("hot", [False, True])
def test_stray_quote_does_not_corrupt_subsequent_records(spark, tmp_path, request, hot):
    if hot:
        request.getfixturevalue("small_groups_are_hot")
    quoted_fields = [
        '"two\nlines"',
        '", two\nlines"',
        '", one line"',
        '"\nbreak first"',
        '""',
        '"a\n"',
    ]
    bodies = ["no,text,day,share"]
    for malformed_body, field in product(
        ['"1,a,,', '1,"a,,', '1,a,",', '1,a,,"'], quoted_fields
    ):
        bodies += [malformed_body, "2,plain,,", f"3,{field},,", '4,"quoted",,']
    assert round_trip_record_bodies(spark, tmp_path, bodies) == bodies


def test_stray_quote_does_not_start_multiline_record(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "\n".join(["a,b", '1,"stray', *["2,b"] * 999, '3,"c"'])
    )
    lines_df = csv_files._add_line_numbers(
        materialize(csv_files._read_lines(spark, str(tmp_path), None))
    )
    assert csv_files._find_multiline_record_parts(lines_df).isEmpty()


def test_ignores_backups_and_partial_uploads(spark, tmp_path):
    for name in ("notes.csv", "notes.csv.bak", "notes-2.csv.part", "notes.csv.gz.tmp"):
        (tmp_path / name).write_text(name)
    for entity in (NOTES, None):
        assert_rows_equal(
            read_records(spark, str(tmp_path), entity).select("body"), [("notes.csv",)]
        )


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = ["header", '1,"open', '2,"fine"', '3,"open', "4,a", "5,a", "6,a", "7,a"]
    (tmp_path / "notes.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    records_df = read_records(spark, str(tmp_path), NOTES)
    assert_rows_equal(records_df.select("record_no", "body"), enumerate(lines))
    assert read_records(spark, str(tmp_path), GAME_EVENTS).isEmpty()


def test_single_line_records_are_numbered_in_file_order_without_shuffle(
    spark, tmp_path
):
    lines_by_file = {
        name: [f"{i},{name}" for i in range(200)] for name in ("notes-b", "notes-a")
    }
    for name, bodies in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(bodies))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_records(spark, str(tmp_path))
    assert "hashpartitioning" not in get_physical_plan(records_df)
    sorted_df = records_df.orderBy("record_id").select("record_no", "body")
    assert collect_rows(sorted_df) == [
        *enumerate(lines_by_file["notes-a"]),
        *enumerate(lines_by_file["notes-b"]),
    ]
