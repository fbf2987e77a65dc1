"""Test jobs with no SQL equivalent using dense linear algebra, brute force and held-out accuracy."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from pitchlake.entities import APPEARANCES, GAMES
from pitchlake.models import jobs as models
from pitchlake.models import outcomes, styles
from pitchlake.models.networks import NON_CLUB_NAMES
from pitchlake.quality import jobs as quality
from pitchlake.reports import jobs as reports
from pitchlake.sources.raw import read_staged
from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    edit_distance,
    query_duckdb,
    create_raw_df,
    collect_rows,
)


@pytest.fixture(params=["medium_data", "messy_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_strength_ratings_match_linear_system_solution(spark, data):
    results = get_reference_rows(
        data, "club_results", "season, club_id, opponent_id, outcome"
    )
    results = [result for result in results if result[0] is not None]
    node_index = {node: i for i, node in enumerate({result[:2] for result in results})}
    matrix = 2 * np.eye(len(node_index))
    rhs = np.ones(len(node_index))
    records = defaultdict(str)
    for season, club, opponent, outcome in results:
        club_index = node_index[season, club]
        matrix[club_index, [club_index, node_index[season, opponent]]] += [1, -1]
        rhs[club_index] += {"W": 0.5, "D": 0, "L": -0.5}[outcome]
        records[season, club] += outcome
    solution = np.linalg.solve(matrix, rhs)
    ratings = {
        row[:2]: row[2:]
        for row in collect_rows(models.club_strength_ratings(spark, data))
    }
    assert ratings == {
        node: (
            len(r),
            r.count("W"),
            r.count("L"),
            pytest.approx(solution[node_index[node]], rel=1e-3),
        )
        for node, r in records.items()
    }


def test_seller_ranks_match_pagerank_fixed_point(spark, data):
    transfers = get_reference_rows(
        data, "stage_transfers", "from_club_name, to_club_name, transfer_fee"
    )
    paid_transfers = [
        (seller, buyer, fee)
        for seller, buyer, fee in transfers
        if fee > 0 and seller != buyer
    ]
    node_index = {
        name: i
        for i, name in enumerate({name for row in paid_transfers for name in row[:2]})
    }
    num_nodes = len(node_index)
    fees = np.zeros((num_nodes, num_nodes))
    for seller, buyer, fee in paid_transfers:
        fees[node_index[seller], node_index[buyer]] += fee
    weights = np.where(fees.sum(axis=0) > 0, fees, 1.0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15),
    )
    ranks = {
        row[0]: row[1:]
        for row in collect_rows(models.transfer_network_rank(spark, data))
    }
    assert ranks == {
        name: (fees[i].sum(), pytest.approx(scores[i] / num_nodes, rel=1e-3))
        for name, i in node_index.items()
    }


def check_communities(spark, data):
    """Check each club's counts and return the intra-community transfer share and modularity."""
    transfers = get_reference_rows(
        data, "dedupe_transfers", "from_club_name, to_club_name"
    )
    transfers = [
        pair
        for pair in transfers
        if pair[0] != pair[1] and not set(pair) & set(NON_CLUB_NAMES)
    ]
    edges = transfers + [pair[::-1] for pair in transfers]
    rows = collect_rows(models.transfer_market_communities(spark, data))
    community = {row[0]: row[1] for row in rows}
    degrees = Counter(club for club, _ in edges)
    sizes = Counter(community.values())
    internal_degrees = Counter(
        club for club, partner in edges if community[club] == community[partner]
    )
    assert sorted(rows) == sorted(
        (
            club,
            community[club],
            sizes[community[club]],
            degrees[club],
            internal_degrees[club],
        )
        for club in degrees
    )
    volumes = Counter(community[club] for club, _ in edges).values()
    internal_share = internal_degrees.total() / max(len(edges), 1)
    return internal_share, internal_share - sum(
        (volume / len(edges)) ** 2 for volume in volumes
    )


def test_most_transfers_are_within_communities(spark, large_data):
    internal_share, modularity = check_communities(spark, large_data)
    assert internal_share > 0.6 and modularity > 0.45


def test_every_trading_club_has_one_community(spark, messy_data, empty_data):
    assert check_communities(spark, messy_data)[1] > 0
    assert check_communities(spark, empty_data) == (0, 0)


def compute_z_scores(data):
    """Return the IDs, features and z-scores of players with at least 450 minutes."""
    career_totals = defaultdict(lambda: np.zeros(5))
    columns = "player_id, minutes_played, goals, assists, yellow_cards"
    for player, minutes, *counts in get_reference_rows(
        data, "stage_appearances", columns
    ):
        if (minutes or 0) > 0:
            career_totals[player] += [1, minutes, *(count or 0 for count in counts)]
    players = sorted(
        player for player, totals in career_totals.items() if totals[1] >= 450
    )
    features = np.array(
        [[*(90 * c[2:] / c[1]), c[1] / c[0]] for c in map(career_totals.get, players)]
    )
    return (
        players,
        features,
        (features - features.mean(axis=0)) / features.std(axis=0) if players else [],
    )


def test_similar_players_are_exact_nearest_neighbours(spark, data):
    players, _, z_scores = compute_z_scores(data)
    assert_rows_equal(
        models.similar_players(spark, data).drop("neighbour_id"),
        [
            (player, rank, distance)
            for player, vector in zip(players, z_scores, strict=True)
            for rank, distance in enumerate(
                np.sort(np.linalg.norm(z_scores - vector, axis=1))[1:6], 1
            )
        ],
    )


def test_style_clusters_are_compact_and_converged(spark, data):
    players, features, z_scores = compute_z_scores(data)
    rows = sorted(collect_rows(models.player_style_clusters(spark, data)))
    assert [row[0] for row in rows] == players
    if players:
        assert np.allclose([row[1:5] for row in rows], features)
        clusters = np.array([row[5] for row in rows])
        assert set(clusters) == set(range(6))
        centroids = np.array([z_scores[clusters == i].mean(axis=0) for i in range(6)])
        nearest_clusters = np.linalg.norm(z_scores[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert np.mean(nearest_clusters == clusters) >= 0.95
        assert np.sum((z_scores - centroids[clusters]) ** 2) <= 0.6 * np.sum(
            z_scores**2
        )


@pytest.mark.parametrize("distinct", [1, 6, 7])
def test_rare_styles_get_clusters_when_most_players_are_identical(spark, distinct):
    goals = [0] * 3000 + [1, 2, 3, 4, 5, 10**6][: distinct - 1]
    rows = [
        (str(i), 1, i, 1, "L1", None, count, 0, 0, 0, 450)
        for i, count in enumerate(goals)
    ]
    clustered_df = styles.cluster_players_by_style(
        create_raw_df(spark, APPEARANCES, *rows)
    )
    assert {row.cluster_no for row in clustered_df.collect()} == set(
        range(min(distinct, 6))
    )


def get_game_outcomes(data):
    columns = "game_id, date, outcome, club_id = home_club_id"
    labels = dict(zip("WDL", outcomes.OUTCOMES, strict=True))
    results = get_reference_rows(data, "club_results", columns)
    return [
        (game, day >= date(2011, 7, 1), labels[o])
        for game, day, o, is_home in results
        if is_home
    ]


def test_every_holdout_game_has_valid_outcome_probabilities(spark, data):
    rows = collect_rows(models.match_outcome_model(spark, data))
    holdout_games = [
        (game, outcome)
        for game, is_holdout, outcome in get_game_outcomes(data)
        if is_holdout
    ]
    assert sorted(row[:2] for row in rows) == sorted(holdout_games)
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in rows)


def compute_relative_log_loss(spark, data):
    """Return the model's log loss divided by that of predicting the training class frequencies."""
    class_counts = Counter(
        outcome for _, is_holdout, outcome in get_game_outcomes(data) if not is_holdout
    )
    rows = models.match_outcome_model(spark, data).collect()
    mean_log_likelihood = np.mean([np.log(row[f"p_{row.outcome}"]) for row in rows])
    return mean_log_likelihood / np.mean(
        [np.log(class_counts[row.outcome] / class_counts.total()) for row in rows]
    )


def test_outcome_model_beats_class_frequency_baseline(spark, large_data):
    assert compute_relative_log_loss(spark, large_data) <= 0.98


def test_outcome_model_does_not_overfit_small_dataset(spark, medium_data):
    assert compute_relative_log_loss(spark, medium_data) <= 1.05


def test_outcome_model_does_not_leak_same_day_or_future_results(spark, messy_data):
    games_df = read_staged(spark, messy_data, GAMES)
    goals_expr = "if(date >= '2011-07-04', home_club_goals + 9, home_club_goals) AS home_club_goals"
    altered_df = games_df.selectExpr(
        *(goals_expr if c == "home_club_goals" else c for c in games_df.columns)
    )
    ids_to_cutoff_df = games_df.filter("date <= '2011-07-04'").select("game_id")
    predictions = (
        outcomes.predict_outcome_probabilities(df, date(2011, 7, 1))
        for df in (games_df, altered_df)
    )
    before_df, after_df = (
        df.join(ids_to_cutoff_df, "game_id").drop("outcome") for df in predictions
    )
    assert before_df.count() > 0
    assert_rows_equal(after_df, collect_rows(before_df))


def check_prices(rows, expected, max_error):
    assert Counter(row[:-1] for row in rows) == Counter(expected)
    assert all(0 < row[-1] < np.inf for row in rows)
    log_prices = np.log([row[-2:] for row in rows if row[-2]])
    if len(log_prices) >= 500:
        known, estimated = log_prices.T
        assert np.sqrt(np.mean((estimated - known) ** 2)) <= max_error * known.std()


def test_market_values_are_estimated_for_all_players(spark, data):
    columns = "player_id, if(market_value_in_eur > 0, market_value_in_eur, NULL)"
    rows = collect_rows(models.market_value_model(spark, data))
    check_prices(
        rows, get_reference_rows(data, "stage_players", columns), max_error=0.8
    )


def test_fees_are_estimated_for_all_non_free_transfers(spark, data):
    transfers = get_reference_rows(data, "dedupe_transfers")
    expected = [
        (*row[:4], row[4] if row[4] > 0 else None) for row in transfers if row[4] != 0
    ]
    check_prices(
        collect_rows(models.transfer_fee_imputation(spark, data)),
        expected,
        max_error=0.75,
    )


def test_duplicate_player_candidates_match_brute_force(spark, data):
    columns = "player_id, date_of_birth, first_name, last_name"
    players = [
        (player, dob, f"{first.strip(' ')} {last.strip(' ')}".lower())
        for player, dob, first, last in get_reference_rows(
            data, "stage_players", columns
        )
        if dob
    ]
    assert_rows_equal(
        quality.duplicate_player_candidates(spark, data),
        [
            (id_a, id_b, dob_a, distance)
            for (id_a, dob_a, name_a), (id_b, dob_b, name_b) in combinations(
                sorted(players), 2
            )
            if dob_a == dob_b and (distance := edit_distance(name_a, name_b)) <= 2
        ],
    )


def test_distinct_players_are_estimated_at_every_grain(spark, data):
    counts_query = """
        SELECT competition_id, year(date - INTERVAL 6 MONTH) AS season, count(DISTINCT player_id)
        FROM appearances_raw
        WHERE player_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL
        GROUP BY ROLLUP (competition_id, season) HAVING count(*) > 0"""
    grains = ["season", "competition", "total"]
    assert {
        row[:3]: row[3]
        for row in collect_rows(reports.approx_distinct_players(spark, data))
    } == {
        (grains[group.count(None)], *group): pytest.approx(
            player_count, rel=0.03, abs=2
        )
        for *group, player_count in query_duckdb(data, counts_query).fetchall()
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    values_query = """
        SELECT player_club_domestic_competition_id, year(date), list(market_value_in_eur)
        FROM player_valuations_raw
        WHERE player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur > 0 GROUP BY ALL"""
    groups = {
        row[:2]: np.array(row[2]) for row in query_duckdb(data, values_query).fetchall()
    }
    rows = collect_rows(reports.approx_value_quantiles(spark, data))
    assert {row[:3] for row in rows} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for row in rows:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert np.mean(values < estimate) - 0.005 <= quantile
            assert quantile <= np.mean(values <= estimate) + 0.005


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data):
    rows = collect_rows(quality.approx_hot_keys(spark, data))
    for column in ("game_id", "club_id", "player_id"):
        counts_query = f"SELECT {column}, count(*) FROM game_lineups_raw WHERE {column} NOTNULL GROUP BY 1"
        counts = Counter(dict(query_duckdb(data, counts_query).fetchall()))
        total = counts.total()
        reported = {row[1]: row[2:] for row in rows if row[0] == column}
        assert {key for key, count in counts.items() if count >= 0.02 * total} <= set(
            reported
        )
        for key, stats in reported.items():
            assert counts[key] >= 0.01 * total
            assert stats == (pytest.approx(counts[key], abs=0.005 * total), total)
