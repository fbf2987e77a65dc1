"""Graph analytics on clubs and players linked by transfers, shared names and shared games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import CLUBS, TRANSFERS
from pitchlake.functions.expressions import exprs, stack
from pitchlake.functions.text import normalise_name
from pitchlake.operators.cleaning import clean, filter_complete_rows, fill_defaults
from pitchlake.operators.communities import detect_communities
from pitchlake.operators.connectivity import connected_components, compute_hop_distances
from pitchlake.operators.joins import join_lookup, with_group_aggregates
from pitchlake.operators.sparse_systems import pagerank
from pitchlake.reports.transfers import TRANSFER_KEY
from pitchlake.scratch import materialize, materialize_with_metrics

# Placeholder names for players without a club. They would act as hubs connected to every club.
NON_CLUB_NAMES = ("Unattached", "Career ended")


def rank_sellers(transfers: DataFrame) -> DataFrame:
    """Compute fees received and PageRank per club name over fee-weighted buyer-to-seller edges."""
    payments = transfers.filter(
        "transfer_fee > 0 AND from_club_name != to_club_name"
    ).selectExpr(
        "to_club_name AS source", "from_club_name AS target", "transfer_fee AS weight"
    )
    sales = payments.groupBy(*exprs(node="target")).agg(*exprs(fees="sum(weight)"))
    return (
        pagerank(payments)
        .join(sales, "node", "left")
        .selectExpr("node AS club_name", "coalesce(fees, 0) AS fees_received", "score")
    )


def detect_trading_communities(
    transfers: DataFrame, excluded_names: Sequence[str] = NON_CLUB_NAMES
) -> DataFrame:
    """Assign each trading club name to a community of clubs that mostly trade among themselves.

    A community is named after its club with the most transfers. `moves` counts a club's incoming
    and outgoing transfers, and `moves_inside` counts those within its community.
    """
    has_placeholder = F.col("from_club_name").isin(*excluded_names) | F.col(
        "to_club_name"
    ).isin(*excluded_names)
    edges = materialize(
        transfers.filter("from_club_name != to_club_name")
        .filter(~has_placeholder)
        .select(*TRANSFER_KEY)
        .distinct()
        .groupBy(*exprs(source="from_club_name", target="to_club_name"))
        .agg(*exprs(weight="count(*)"))
    )
    memberships = detect_communities(edges).select("node", "community")
    symmetric_edges = edges.select(
        stack(["source, target", "target, source"], "club_name, partner"), "weight"
    )
    symmetric_edges = join_lookup(
        symmetric_edges, memberships.toDF("club_name", "label"), ["club_name"]
    )
    symmetric_edges = join_lookup(
        symmetric_edges, memberships.toDF("partner", "partner_label"), ["partner"]
    )
    club_stats = symmetric_edges.groupBy("club_name", "label").agg(
        *exprs(
            moves="sum(weight)",
            moves_inside="sum(if(label = partner_label, weight, 0))",
        )
    )
    most_active_club = "min(struct(-moves, club_name)).club_name"
    communities = with_group_aggregates(
        club_stats, ["label"], community=most_active_club, community_clubs="count(*)"
    )
    return communities.select(
        "club_name", "community", "community_clubs", "moves", "moves_inside"
    )


def find_alias_groups(raw_clubs: DataFrame, raw_transfers: DataFrame) -> DataFrame:
    """Group club ids linked by shared names, covering both renamed and identically named clubs.

    Takes raw rows because staging drops the club ids from transfers. Each group is identified by
    its minimum club id and includes counts of its distinct ids and names.
    """
    aliases, groups = _link_aliases(raw_clubs, raw_transfers)
    group_sizes = (
        join_lookup(aliases, groups, ["club_id"])
        .groupBy("group_id")
        .agg(
            *exprs(
                group_ids="count(DISTINCT club_id)", group_names="count(DISTINCT name)"
            )
        )
    )
    return join_lookup(groups, group_sizes, ["group_id"]).select(
        "club_id", *group_sizes.columns
    )


def resolve_clubs(raw_transfers: DataFrame, raw_clubs: DataFrame) -> DataFrame:
    """Return each complete transfer with its resolved seller and buyer club ids and match rules.

    Each side uses the first rule that matches exactly one known club: its raw 'id', its 'name', or
    the 'alias' group of that name. Otherwise the rule is 'none'. The joins never drop or duplicate
    a transfer.
    """
    known_clubs = clean(raw_clubs, CLUBS, up_to="name").withColumn(
        "name", normalise_name("name")
    )
    aliases, groups = _link_aliases(raw_clubs, raw_transfers)
    unique_club_id = "if(count(*) = 1, min(club_id), NULL)"
    by_name = known_clubs.groupBy("name").agg(*exprs(by_name=unique_club_id))
    by_group = (
        known_clubs.join(groups, "club_id")
        .groupBy("group_id")
        .agg(*exprs(by_alias=unique_club_id))
    )
    name_lookup = (
        join_lookup(aliases, groups, ["club_id"]).select("name", "group_id").distinct()
    )
    name_lookup = (
        join_lookup(name_lookup, by_group, ["group_id"])
        .drop("group_id")
        .join(by_name, "name", "left")
    )
    name_lookup = materialize(name_lookup)
    id_lookup = known_clubs.selectExpr("club_id", "club_id AS by_id")

    transfers = fill_defaults(filter_complete_rows(raw_transfers, TRANSFERS), TRANSFERS)
    when_clauses = " ".join(
        f"WHEN by_{r} IS NOT NULL THEN '{r}'" for r in ("id", "name", "alias")
    )
    club_id_expr = "coalesce(by_id, by_name, by_alias)"
    rule_expr = f"CASE {when_clauses} ELSE 'none' END"
    output_columns = [*TRANSFERS.required, "transfer_fee"]
    for side, role in (("from", "seller"), ("to", "buyer")):
        join_keys = {
            "club_id": F.col(f"{side}_club_id"),
            "name": normalise_name(f"{side}_club_name"),
        }
        joined = join_lookup(
            transfers.withColumns(join_keys), id_lookup, ["club_id"], "left"
        )
        joined = join_lookup(joined, name_lookup, ["name"], "left")
        resolved_columns = {f"{role}_club_id": club_id_expr, f"{role}_rule": rule_expr}
        transfers = joined.select(*transfers.columns, *exprs(**resolved_columns))
        output_columns += resolved_columns
    return transfers.select(*output_columns)


def _link_aliases(
    raw_clubs: DataFrame, raw_transfers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pairs of `club_id` and normalised `name`, and each id's `group_id`."""
    transfer_clubs = raw_transfers.select(
        stack(
            ["from_club_id, from_club_name", "to_club_id, to_club_name"],
            "club_id, name",
        )
    )
    aliases = materialize(
        transfer_clubs.unionByName(raw_clubs.select("club_id", "name"))
        .withColumn("name", normalise_name("name"))
        .filter("club_id IS NOT NULL AND name != ''")
        .distinct()
    )
    return aliases, connected_components(aliases, "club_id", "name").toDF(
        "club_id", "group_id"
    )


def compute_teammate_separation(appearances: DataFrame) -> DataFrame:
    """Compute each player's degrees of separation from the player with the most appearances.

    Teammates played in the same game for the same club. `degrees` is null for unreachable players.
    """
    lineup_key = ["game_id", "player_club_id"]
    memberships = materialize(appearances.select("player_id", *lineup_key))
    players, metrics = materialize_with_metrics(
        memberships.groupBy("player_id").count(),
        source="min(struct(-count, player_id)).player_id",
    )
    players = players.drop("count").withColumn(
        "source_id", F.lit(metrics["source"]).cast("long")
    )
    distances = compute_hop_distances(
        players.filter("player_id = source_id"), memberships, "player_id", lineup_key
    )
    return players.join(
        distances.withColumnRenamed("hops", "degrees"), "player_id", "left"
    )
