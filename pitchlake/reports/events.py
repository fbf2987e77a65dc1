"""Game event reports: goals, assists and cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import UNKNOWN_NUMBER, UNKNOWN_TEXT
from pitchlake.functions.expressions import exprs
from pitchlake.functions.ratios import ratio
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.reports.results import POINTS_FOR_WIN, club_results


def build_goal_timeline(events: DataFrame, games: DataFrame) -> DataFrame:
    """Sequence each game's goals, with the running score and each goal's effect on it.

    Goals with a null minute are excluded.
    """
    timed_goals = events.filter("event_type = 'goal' AND event_minute IS NOT NULL")
    game_clubs = games.select("game_id", "home_club_id", "away_club_id")
    goals = (
        join_lookup(timed_goals, game_clubs, ["game_id"])
        .filter(
            "home_club_id != away_club_id AND club_id IN (home_club_id, away_club_id)"
        )
        .withColumn("by_host", F.expr("club_id = home_club_id"))
        .select("game_event_id", "game_id", "event_minute", "club_id", "by_host")
    )
    timeline = OrderedGroups.of(goals, ["game_id"], ["event_minute", "game_event_id"])
    scores = timeline.running_sum(
        home_score="int(by_host)", away_score="int(NOT by_host)"
    )
    margin = "if(by_host, home_score - away_score, away_score - home_score)"
    return scores.rows.selectExpr(
        "game_event_id",
        "game_id",
        "home_score + away_score AS goal_no",
        "event_minute",
        "club_id",
        "home_score",
        "away_score",
        f"""CASE
            WHEN {margin} < 0 THEN 'behind'
            WHEN {margin} = 0 THEN 'equaliser'
            WHEN {margin} = 1 THEN 'lead'
            ELSE 'extends'
        END AS effect""",
    )


def compute_comebacks(events: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the points won after trailing and dropped after leading, per club and season.

    Only games whose goal timeline matches the recorded score are included. Goalless games have no
    timeline and are excluded.
    """
    goals_by_game = build_goal_timeline(events, games).groupBy("game_id")
    game_summaries = goals_by_game.agg(
        *exprs(
            home_club_goals="max(home_score)",
            away_club_goals="max(away_score)",
            hosts_led="any(home_score > away_score)",
            visitors_led="any(home_score < away_score)",
        )
    )
    led = "if(at_home, hosts_led, visitors_led)"
    trailed = "if(at_home, visitors_led, hosts_led)"
    return (
        club_results(
            games.join(
                game_summaries, ["game_id", "home_club_goals", "away_club_goals"]
            )
        )
        .groupBy("club_id", "season")
        .agg(
            *exprs(
                games_trailed=f"count_if({trailed})",
                points_rescued=f"sum(if({trailed}, points, 0))",
                games_led=f"count_if({led})",
                points_dropped=f"sum(if({led}, {POINTS_FOR_WIN} - points, 0))",
            )
        )
    )


def compute_referee_card_rates(games: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each known referee's cards per game and the share shown to away clubs.

    Games with no event data are excluded, as they would otherwise count as games with no cards.
    """
    cards = events.groupBy("game_id", "club_id").agg(
        *exprs(
            yellow="count_if(event_type = 'yellow')", red="count_if(event_type = 'red')"
        )
    )
    with_known_referee = games.filter(F.col("referee") != UNKNOWN_TEXT)
    away_cards = "sum(if(club_id = away_club_id, yellow + red, 0))"
    return (
        join_lookup(cards, with_known_referee, ["game_id"])
        .groupBy("referee")
        .agg(
            *exprs(
                games="count(DISTINCT game_id)",
                yellow_cards="sum(yellow)",
                red_cards="sum(red)",
                cards_per_game="sum(yellow + red) / count(DISTINCT game_id)",
                away_card_share=ratio(away_cards, "sum(yellow + red)"),
            )
        )
    )


def rank_assist_partnerships(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each club's top provider-scorer pairs, with their share of its assisted goals."""
    is_assisted_goal = (
        f"event_type = 'goal' AND player_assist_id NOT IN ({UNKNOWN_NUMBER}, player_id)"
    )
    partnerships = (
        events.filter(is_assisted_goal)
        .groupBy(
            "club_id", *exprs(provider_id="player_assist_id", scorer_id="player_id")
        )
        .agg(*exprs(goals="count(*)"))
    )
    totals = partnerships.groupBy("club_id").agg(*exprs(club_goals="sum(goals)"))
    rank = F.expr("rank() OVER (PARTITION BY club_id ORDER BY goals DESC)")
    top_partnerships = partnerships.withColumn("place", rank).filter(
        f"place <= {top_n}"
    )
    return top_partnerships.join(totals, "club_id").selectExpr(
        *partnerships.columns, "goals / club_goals AS share", "bigint(place) AS place"
    )
