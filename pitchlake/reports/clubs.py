"""Club reports: form, streaks, manager spells, head-to-head records and squad profiles."""

from datetime import date

from pyspark.sql import DataFrame

from pitchlake.entities import OPEN_ENDED, UNKNOWN_TEXT
from pitchlake.functions.expressions import exprs, literal
from pitchlake.functions.seasons import DAYS_PER_YEAR
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.reports.results import POINTS_FOR_DRAW, POINTS_FOR_WIN, club_results


def _group_by_club_chronologically(results: DataFrame, *columns: str) -> OrderedGroups:
    df = results.selectExpr("club_id", "game_id", "date", *columns)
    return OrderedGroups.of(df, ["club_id"], ["date", "game_id"])


def recent_form(games: DataFrame, length: int = 5) -> DataFrame:
    """Return the rest days and previous `length` outcomes for each club and game."""
    results = _group_by_club_chronologically(
        club_results(games), "opponent_id", "outcome"
    )
    points = f"{POINTS_FOR_WIN}L * regexp_count(form, 'W') + {POINTS_FOR_DRAW} * regexp_count(form, 'D')"
    return results.preceding("before", "struct(date, outcome)", length).rows.select(
        *results.rows.columns,
        *exprs(
            form="array_join(before.outcome, '')",
            form_points=points,
            rest_days="bigint(datediff(date, try_element_at(before, -1).date))",
        ),
    )


def compute_longest_streaks(games: DataFrame) -> DataFrame:
    """Compute each club's longest winning, unbeaten and losing streaks and current unbeaten streak.

    The streak length at each game is the number of games since that type of streak was last broken.
    """
    results = (
        _group_by_club_chronologically(club_results(games), "outcome")
        .running_sum(game_no="1")
        .running_max(
            last_without_win="if(outcome != 'W', game_no, 0)",
            last_defeat="if(outcome = 'L', game_no, 0)",
            last_without_defeat="if(outcome != 'L', game_no, 0)",
        )
    )
    return results.rows.groupBy("club_id").agg(
        *exprs(
            games="count(*)",
            longest_winning="max(game_no - last_without_win)",
            longest_unbeaten="max(game_no - last_defeat)",
            longest_losing="max(game_no - last_without_defeat)",
            current_unbeaten="count(*) - max(last_defeat)",
        )
    )


def manager_spells(games: DataFrame) -> DataFrame:
    """Group each club's consecutive games under one manager into spells, with points per game.

    Games with an unknown manager are skipped; a manager who returns starts a new spell.
    """
    manager = (
        "if(at_home, home_club_manager_name, away_club_manager_name) AS manager_name"
    )
    results = club_results(games).selectExpr("*", manager)
    with_known_manager = results.filter(f"manager_name != {literal(UNKNOWN_TEXT)}")
    with_spell_no = (
        _group_by_club_chronologically(with_known_manager, "manager_name", "points")
        .preceding("before", "manager_name", 1)
        .running_sum(spell_no="int(before != array(manager_name))")
    )
    return with_spell_no.rows.groupBy("club_id", "spell_no", "manager_name").agg(
        *exprs(
            first_date="min(date)",
            last_date="max(date)",
            games="count(*)",
            points_per_game="avg(points)",
        )
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents; `club_a` has the smaller id."""
    matchups = club_results(games).filter("club_id < opponent_id")
    return matchups.groupBy(*exprs(club_a="club_id", club_b="opponent_id")).agg(
        *exprs(
            games="count(*)",
            wins_a="count_if(outcome = 'W')",
            draws="count_if(outcome = 'D')",
            wins_b="count_if(outcome = 'L')",
            goals_a="sum(goals_for)",
            goals_b="sum(goals_against)",
            last_date="max(date)",
            last_game_id="max(struct(date, game_id)).game_id",
        )
    )


def build_squad_profile(
    clubs: DataFrame, players: DataFrame, as_of_date: date
) -> DataFrame:
    """Summarise each club's squad size, age, height, value and contracts expiring within a year.

    Ages and contract expiry are relative to `as_of_date`. Staging fills unknown heights and market
    values with 0, so only positive values are included.
    """
    start = f"TIMESTAMP '{as_of_date} 00:00:00Z'"
    end = f"timestamp(concat(string(add_months({literal(as_of_date)}, 12)), ' 00:00:00Z'))"
    expiry = "contract_expiration_date"
    open_ended = f"TIMESTAMP '{OPEN_ENDED}Z'"
    squads = players.groupBy(*exprs(club_id="current_club_id")).agg(
        *exprs(
            squad_size="count(*)",
            avg_age=f"avg(datediff({literal(as_of_date)}, date_of_birth)) / {DAYS_PER_YEAR}D",
            avg_height="avg(if(height_in_cm > 0, height_in_cm, NULL))",
            squad_value="sum(greatest(market_value_in_eur, 0))",
            expiring_contracts=f"count_if({expiry} >= {start} AND {expiry} < {end})",
            unknown_contracts=f"count_if({expiry} IS NULL OR {expiry} = {open_ended})",
        )
    )
    zero_fill_columns = [
        "squad_size",
        "squad_value",
        "expiring_contracts",
        "unknown_contracts",
    ]
    return (
        clubs.select("club_id")
        .join(squads, "club_id", "left")
        .fillna(0, zero_fill_columns)
    )
