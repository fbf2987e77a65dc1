"""Per-club game results, the input to most club reports."""

from pyspark.sql import DataFrame

from pitchlake.functions.expressions import exprs, literal, stack

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1


def filter_completed_games(games: DataFrame) -> DataFrame:
    """Return the games that have both scores and two different clubs."""
    return games.filter(
        "home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL "
        "AND home_club_id != away_club_id"
    )


def club_results(games: DataFrame) -> DataFrame:
    """Unpivot each completed game into two rows, one per club.

    Adds `club_id`, `opponent_id`, `at_home`, `goals_for`, `goals_against`, `points` and `outcome`,
    which is 'W', 'D' or 'L'.
    """
    unpivot_expr = stack(
        [
            "home_club_id, away_club_id, true, home_club_goals, away_club_goals",
            "away_club_id, home_club_id, false, away_club_goals, home_club_goals",
        ],
        "club_id, opponent_id, at_home, goals_for, goals_against",
    )
    result_cols = exprs(
        outcome=_outcome_case_sql("W", "D", "L"),
        points=_outcome_case_sql(POINTS_FOR_WIN, POINTS_FOR_DRAW, 0),
    )
    return (
        filter_completed_games(games)
        .select("*", unpivot_expr)
        .select("*", *result_cols)
    )


def _outcome_case_sql(
    win_value: str | int, draw_value: str | int, loss_value: str | int
) -> str:
    return f"""
        CASE
            WHEN goals_for > goals_against THEN {literal(win_value)}
            WHEN goals_for = goals_against THEN {literal(draw_value)}
            ELSE {literal(loss_value)}
        END"""
