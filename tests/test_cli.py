"""Tests for the CLI, run against the shared test Spark session."""

import pytest

from pitchlake import cli
from pitchlake.registry import JOBS
from tests.support import assert_matches_reference, assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_single_table_end_to_end_from_csv_to_sql_table(lake, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "player_valuations.csv").write_text(
        "a,b,c,d,e\n1,2012-01-31,500,,\n,2012-01-31,9,,\n"
    )
    query = "SELECT sum(market_value_in_eur) FROM player_valuations_stage"
    (tmp_path / "total.sql").write_text(query)
    cli.main(["refresh", str(inbox), lake.root, "--table", "player_valuations"])
    cli.main(["sql", lake.root, "total", str(tmp_path / "total.sql")])
    assert_rows_equal(lake.analytics("total").read(), [(500,)])

    cli.main(
        [
            "refresh",
            str(inbox),
            lake.root,
            "--table",
            "player_valuations",
            "--layer",
            "raw",
        ]
    )
    capsys.readouterr()
    cli.main(["superseded", lake.root])
    table_path, rejects_path = capsys.readouterr().out.splitlines()
    assert table_path == lake.path("raw/player_valuations_raw/00000001-full")
    assert rejects_path.startswith(lake.path("old_errors/player_valuations/malformed/"))


@pytest.mark.parametrize("columns", ["detected", "header"])
def test_refresh_infers_columns_from_files(lake, tmp_path, columns):
    (inbox := tmp_path / "inbox").mkdir()
    csv_text = (
        "date,note,market_value_in_eur,player_id\n2012-01-31,new,500,7\nsoon,,9,8\n"
    )
    (inbox / "player_valuations.csv").write_text(csv_text)
    table_args = ["--table", "player_valuations"]
    cli.main(["refresh", str(inbox), lake.root, *table_args, "--columns", columns])
    staged_df = lake.published("stage")["player_valuations_stage"].read()
    assert_rows_equal(staged_df.drop("date"), [(7, 500, "new")])


def test_missing_layer_inputs_exit_with_error_message(lake, small_data):
    with pytest.raises(SystemExit, match="analytics.clubs_stats"):
        cli.main(["refresh", small_data, lake.root, "--layer", "analytics"])


def test_unknown_table_exits_with_error_message(lake, small_data):
    with pytest.raises(SystemExit, match="matches"):
        cli.main(["refresh", small_data, lake.root, "--table", "matches"])


def test_raw_tables_can_be_staged_directly_and_registered_in_catalog(
    spark, lake, small_data
):
    cli.main(["refresh", small_data, lake.root, "--raw-tables", "--table", "clubs"])
    assert_matches_reference(
        lake.published("stage")["clubs_stage"].read(), small_data, "stage_clubs"
    )
    cli.main(["register", lake.root, "--prefix", "direct_"])
    assert_matches_reference(
        spark.table("direct_stage.clubs_stage"), small_data, "stage_clubs"
    )


def test_report_is_stored_as_analytics_table(lake, small_data):
    cli.main(["run", "head_to_head", small_data, lake.root])
    assert_matches_reference(
        lake.analytics("head_to_head").read(), small_data, "head_to_head"
    )


def test_report_reads_stage_tables_from_lake(lake, small_data):
    cli.main(["run", "stage_games", small_data, lake.root])
    cli.main(["run", "manager_spells", lake.root, lake.root])
    assert_matches_reference(
        lake.analytics("manager_spells").read(), small_data, "manager_spells"
    )
