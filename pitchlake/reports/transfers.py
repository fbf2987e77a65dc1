"""Transfer reports: deduplication, club balances, flows between countries and club spells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import UNKNOWN_TEXT
from pitchlake.functions.expressions import exprs
from pitchlake.functions.seasons import season_start_year
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.operators.rows import union_all
from pitchlake.plans.analytics import aggregate_fees_by_club_name

# Natural key: records that match on these columns are duplicates of the same transfer.
TRANSFER_KEY = ("player_id", "transfer_date", "from_club_name", "to_club_name")


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return one row per transfer, with maximum amounts and the fee overcounted by duplicates."""
    paid_fee_sql = "greatest(transfer_fee, 0)"
    return transfers.groupBy(*TRANSFER_KEY).agg(
        *exprs(
            transfer_fee="max(transfer_fee)",
            market_value_in_eur="max(market_value_in_eur)",
            reports="count(*)",
            overcounted_fee=f"sum({paid_fee_sql}) - max({paid_fee_sql})",
        )
    )


def compute_balance_by_season(clubs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute each club's sales, purchases and running balance per season with a paid transfer."""
    fees = aggregate_fees_by_club_name(
        transfers.withColumn("season", season_start_year("transfer_date")), "season"
    )
    balances = fees.select(
        "*",
        *exprs(
            net="sales - acquisitions",
            running_net="sum(sales - acquisitions) OVER (PARTITION BY name ORDER BY season)",
        ),
    )
    return join_lookup(clubs.select("club_id", "name"), balances, ["name"]).drop("name")


def compute_flows_between_countries(
    transfers: DataFrame, clubs: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Aggregate transfer counts and fees by season, origin country and destination country.

    A club name maps to a country only if all clubs with that name share the same one. This keeps
    the join key unique, so every transfer is counted exactly once.
    """
    leagues = competitions.selectExpr(
        "competition_id AS domestic_competition_id", "country_name"
    )
    club_countries = (
        join_lookup(clubs, leagues, ["domestic_competition_id"])
        .groupBy("name")
        .agg(
            *exprs(
                country="if(min(country_name) = max(country_name), min(country_name), NULL)"
            )
        )
    )
    flows = transfers.select(
        "from_club_name",
        "to_club_name",
        *exprs(
            season=season_start_year("transfer_date"), fee="greatest(transfer_fee, 0)"
        ),
    )
    for prefix in ("from", "to"):
        country_lookup = club_countries.toDF(f"{prefix}_club_name", f"{prefix}_country")
        flows = join_lookup(flows, country_lookup, [f"{prefix}_club_name"], "left")
    return (
        flows.fillna(UNKNOWN_TEXT, ["from_country", "to_country"])
        .groupBy("season", "from_country", "to_country")
        .agg(
            *exprs(
                transfers="count(*)",
                paid_transfers="count_if(fee > 0)",
                fees="sum(fee)",
            )
        )
    )


def build_club_spells(transfers: DataFrame, appearances: DataFrame) -> DataFrame:
    """Build each player's club spells between transfers, with appearances and resale profit.

    Transfers and match days are unioned into one timeline, where the running count of transfers is
    the spell number. A transfer also closes the previous spell and sorts before same-day games.
    """
    transfer_events = deduplicate_transfers(transfers).selectExpr(
        "player_id",
        "transfer_date AS date",
        "false AS is_match_day",
        "from_club_name AS seller",
        "to_club_name AS buyer",
        "transfer_fee AS fee",
    )
    match_days = (
        appearances.filter("date IS NOT NULL")
        .groupBy("player_id", "date")
        .agg(*exprs(is_match_day="true", appearances="count(*)", goals="sum(goals)"))
    )
    timeline = OrderedGroups.of(
        union_all([transfer_events, match_days]),
        ["player_id"],
        ["date", "is_match_day", "seller", "buyer"],
    ).running_sum(spell_no="int(NOT is_match_day)")
    closes_spell = F.expr("explode(if(is_match_day, array(false), array(false, true)))")
    spells = (
        timeline.rows.withColumn("closes", closes_spell)
        .groupBy("player_id", *exprs(spell_no="spell_no - int(closes)"))
        .agg(
            *exprs(
                arrival="max(if(is_match_day OR closes, NULL, struct(date, buyer, fee)))",
                sale="max(if(closes, struct(date, seller, fee), NULL))",
                appearances="coalesce(sum(appearances), 0)",
                goals="coalesce(sum(goals), 0)",
            )
        )
    )
    is_resale = "arrival.fee >= 0 AND sale.fee >= 0 AND sale.seller = arrival.buyer"
    return spells.filter("spell_no > 0").selectExpr(
        "player_id",
        "spell_no",
        "arrival.buyer AS club_name",
        "arrival.date AS start_date",
        "sale.date AS end_date",
        "appearances",
        "goals",
        f"if({is_resale}, sale.fee - arrival.fee, NULL) AS resale_profit",
    )
