"""Tests for deliveries that drift from the declared schema. All input files are synthetic."""

import csv
import re
from collections import Counter
from datetime import date, datetime

import pytest

from pitchlake.entities import CLUBS, ENTITIES, GAMES, PLAYER_VALUATIONS, Entity
from pitchlake.plans import analytics, jobs
from pitchlake.plans.stage import DUPLICATES, UNFIT, StageCounts, publish_stage
from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    query_duckdb,
    create_raw_df,
    collect_rows,
    settings,
)

TYPE_PARSERS = {
    "bigint": (r"-?\d{1,18}", int),
    "double": (r"-?\d+(\.\d+)?", float),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "string": ("(?s).*", str),
}


def parse_value(text, data_type):
    pattern, convert = TYPE_PARSERS[data_type]
    if text and not re.fullmatch(pattern, text):
        raise ValueError(text)
    return convert(text) if text else None


def load_expected_by_header(data_dir, entity):
    """Return an entity's expected columns, rows and reject count using Python's CSV reader."""
    statuses = dict(
        get_reference_rows(data_dir, "delivery_header_audit", "file_name, status")
    )
    records = query_duckdb(
        data_dir, f"FROM csv_drift_records WHERE entity = '{entity.name}'"
    )
    headers, rows, reject_count = {}, [], 0
    for file, record_no, body in sorted(
        records.select("file_name, record_no, body").fetchall()
    ):
        try:
            if statuses[file] not in ("ok", "reordered", "changed"):
                raise ValueError(statuses[file])
            (fields,) = csv.reader([body.removeprefix("\ufeff")], strict=True)
            if record_no:
                named_fields = zip(headers[file], fields, strict=True)
                rows.append(
                    {
                        c: parse_value(text, entity.columns.get(c, "string"))
                        for c, text in named_fields
                    }
                )
            else:
                headers[file] = [name.strip(" ").lower() for name in fields]
        except (ValueError, csv.Error):
            reject_count += record_no > 0
    columns = [
        *entity.columns,
        *sorted(set().union(*headers.values()) - set(entity.columns)),
    ]
    return columns, [[row.get(name) for name in columns] for row in rows], reject_count


@pytest.fixture(params=["small_data", "messy_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fields_are_loaded_by_header_name(spark, data_dir):
    expected = []
    for entity in ENTITIES:
        columns, rows, reject_count = load_expected_by_header(data_dir, entity)
        for index, name in enumerate(columns):
            values = [row[index] for row in rows if row[index] is not None]
            counts = len(rows), reject_count, len(values), len(set(values))
            expected.append((entity.name, name, name in entity.columns, *counts))
    assert_rows_equal(jobs.load_deliveries_by_header(spark, data_dir), expected)


def test_undeclared_column_values_come_from_deduplicated_rows(spark, data_dir):
    expected = []
    for entity in ENTITIES:
        columns, rows, _ = load_expected_by_header(data_dir, entity)
        rows = [row for row in rows if None not in row[: len(entity.required)]]
        rows.sort(
            key=lambda row: [(value is None, value) for value in row], reverse=True
        )
        for row in {row[0]: row for row in rows}.values() if entity.key else rows:
            extra_fields = [
                (c, text)
                for c, text in zip(columns, row)
                if text and c not in entity.columns
            ]
            expected += [
                (entity.name, str(row[0]), *field)
                for field in extra_fields or [(None, None)]
            ]
    assert_rows_equal(jobs.stage_undeclared_columns(spark, data_dir), expected)


def test_reordered_columns_fail_positional_load_but_load_by_header(
    spark, lake, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    csv_text = "market_value_in_eur,date,player_id\n500000,2012-01-31,7\n"
    (input_dir / "player_valuations.csv").write_text(csv_text)
    with pytest.raises(ValueError, match="load it by header"):
        jobs.load_player_valuations_csv(spark, str(input_dir), lake.root)
    jobs.load_deliveries_by_header(spark, str(input_dir), lake.root)
    assert_rows_equal(
        lake.raw(PLAYER_VALUATIONS).read(), [(7, date(2012, 1, 31), 500000, None, None)]
    )


def test_undeclared_columns_are_preserved_in_rejects_and_do_not_affect_analytics(
    spark, lake
):
    clubs_df = create_raw_df(spark, CLUBS, (1, "Alba", "L1")).selectExpr(
        "*", "explode(array(30, 25)) size"
    )
    publish_stage(lake, CLUBS, clubs_df)
    assert_rows_equal(lake.stage(CLUBS).read().select("club_id", "size"), [(1, 25)])
    duplicates_df = spark.read.csv(lake.rejects(CLUBS, DUPLICATES).path, header=True)
    assert_rows_equal(duplicates_df.select("club_id", "size"), [("1", "30")])
    games_df = create_raw_df(spark, GAMES, (1, "L1", date(2011, 8, 1), 1, 2))
    publish_stage(
        lake, GAMES, games_df.selectExpr("*", "'x' AS club_id", "'y' AS away")
    )
    analytics.CLUBS_STATS.publish(lake)
    assert_rows_equal(
        lake.analytics("clubs_stats").read().select("club_id", "total_matches"),
        [(1, 1)],
    )


def test_staging_allows_only_lossless_casts(spark, lake):
    columns = {"no": "bigint", "day": "date", "seen": "string", "unused": "bigint"}
    notes = Entity("notes", columns, dropped=("unused",))
    raw_df = spark.sql("""
        SELECT no, timestamp(day || 'Z') AS Day, timestamp(day || 'Z') AS seen, 'x' AS unused
        FROM VALUES (1D, '2012-01-31 00:00:00'), (1.5D, NULL), (2D, '2012-01-31 09:00:00'),
            (1e19D, NULL), (NULL, NULL) AS given (no, day)""")
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert publish_stage(lake, notes, raw_df) == StageCounts(2, 0, 0, 3)
    midnight = datetime(2012, 1, 31)
    assert_rows_equal(
        lake.stage(notes).read(), [(1, midnight.date(), str(midnight)), (None,) * 3]
    )


def test_table_with_inferred_schema_can_be_staged(spark, lake, medium_data):
    inferred_df = jobs.load_with_detected_schema(spark, medium_data, lake.root)
    assert dict(inferred_df.dtypes)["date"] == "string"
    staged_df = jobs.stage_games(spark, lake.root, lake.root)
    malformed = get_reference_rows(
        medium_data, "csv_malformed_records", "entity, reason"
    )
    assert (
        lake.rejects(GAMES, UNFIT).read().count()
        == malformed.count(("games", "bad_value"))
        > 0
    )

    jobs.load_games_csv(spark, medium_data, lake.root)
    assert_rows_equal(
        jobs.stage_games(spark, lake.root, lake.root), collect_rows(staged_df)
    )
    assert lake.rejects(GAMES, UNFIT).read().isEmpty()


def test_refresh_with_inferred_schema_accounts_for_every_record(spark, data_dir):
    report = {
        row[:2]: row
        for row in jobs.refresh_with_detected_schema(spark, data_dir).collect()
    }
    records = get_reference_rows(
        data_dir, "checked_records", "entity, reason, column_name"
    )
    type_counts = Counter(
        get_reference_rows(data_dir, "infer_csv_schema", "entity, inferred_type")
    )
    assert len(report) == 24
    for entity in ENTITIES:
        raw_stats = report["raw", entity.name]
        stage_stats = report["stage", entity.name]
        checks = [check for name, *check in records if name == entity.name]
        assert raw_stats.row_count == sum(
            reason in (None, "bad_value") for reason, _ in checks
        )
        assert raw_stats.row_count + raw_stats.rejected_rows == len(checks)
        assert (
            raw_stats.text_columns == type_counts[entity.name, "string"] or not checks
        )
        assert stage_stats.unfit_rows == sum(
            column in entity.staged_columns for _, column in checks
        )
        assert stage_stats.row_count + stage_stats.rejected_rows == raw_stats.row_count
