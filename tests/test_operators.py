"""Test operators against window functions and brute-force results, with and without hot keys."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.operators import connectivity, neighbours, sparse_systems
from pitchlake.operators.communities import detect_communities
from pitchlake.operators.connectivity import connected_components, compute_hop_distances
from pitchlake.operators.cooccurrence import find_cooccurring_pairs
from pitchlake.operators.dedupe import DuplicateCandidates, deduplicate_by_key
from pitchlake.operators.joins import (
    join_on_either_key,
    with_group_aggregates,
    semi_join,
    anti_join,
)
from pitchlake.operators.neighbours import nearest_neighbours
from pitchlake.operators.ordered import OrderedGroups, as_of_join, add_row_numbers
from pitchlake.operators.quantiles import compute_exact_quantiles
from pitchlake.operators.regression import predict_out_of_fold
from pitchlake.operators.rows import create_literal_df
from pitchlake.operators.similar_text import find_similar_pairs
from tests.support import (
    assert_rows_equal,
    edit_distance,
    count_join_output_rows,
    collect_rows,
    settings,
)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["plain", "hot"])
def either_path(request):
    if request.param == "hot":
        request.getfixturevalue("small_groups_are_hot")
    return request.param


def test_deduplication_sorts_nulls_last_and_strings_by_code_point(spark):
    rows = [
        (1, None, 0),
        (1, "b", 9),
        (1, "b", None),
        (2, "😀", 0),
        (2, "￮", 1),
        (3, None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = deduplicate_by_key(
            create_literal_df(spark, input_rows, "k int, a string, b int"), ["k"]
        )
        assert_rows_equal(deduplicated_df, [(1, "b", 9), (2, "￮", 1), (3, None, None)])


def test_deduplicated_and_dropped_rows_reconcile_across_partitions(
    spark, rng, either_path
):
    rows = [
        (rng.choice([0, 0, i, i // 2]), rng.choice(["a", "b", None]))
        for i in range(200)
    ]
    df = create_literal_df(spark, rows, "k int, v string").repartition(7)
    candidates = DuplicateCandidates.among(df, ["k"])
    assert candidates.has_hot_keys == (either_path == "hot")
    assert_rows_equal(
        candidates.losers().unionByName(deduplicate_by_key(df, ["k"])), rows
    )


def test_join_on_either_key_matches_or_condition_join(spark, rng):
    club_ids = [1, 1, 2, 3, 9, None]
    games = [(i, rng.choice(club_ids), rng.choice(club_ids)) for i in range(80)]
    games = create_literal_df(spark, games, "game int, home int, away int")
    clubs = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    clubs = create_literal_df(spark, clubs, "club int, name string")
    expected_df = clubs.join(games, F.expr("home = club OR away = club"))
    joined_df = join_on_either_key(games, "home", "away", clubs, "club")
    assert_rows_equal(joined_df.select(expected_df.columns), collect_rows(expected_df))


def test_joins_are_null_safe(spark):
    df = create_literal_df(spark, [(None, 1), (None, 2), (1, 5)], "k int, v int")
    null_keys_df = df.filter("k IS NULL")
    assert_rows_equal(
        with_group_aggregates(df, ["k"], s="sum(v)"),
        [(None, 1, 3), (None, 2, 3), (1, 5, 5)],
    )
    assert_rows_equal(semi_join(df, null_keys_df, ["k"]), [(None, 1), (None, 2)])
    assert_rows_equal(anti_join(df, null_keys_df, ["k"]), [(1, 5)])


@pytest.fixture
def timeline(spark, rng):
    keys = [1] * 8 + [None] * 6 + list(range(2, 8))
    rows = [
        (
            rng.choice(keys),
            date(2011, 1, 1) + timedelta(rng.randrange(12)),
            i,
            rng.randint(-5, 9),
        )
        for i in range(70)
    ]
    return create_literal_df(spark, rows, "k int, day date, no int, v bigint")


def test_ordered_groups_match_window_functions(timeline, either_path):
    groups = OrderedGroups.of(timeline, ["k"], ["day", "no"])
    assert groups.has_hot_groups == (either_path == "hot")
    window_spec = "PARTITION BY k ORDER BY day, no"
    cases = [
        (groups.sum(x="v"), "sum(v) OVER (PARTITION BY k)"),
        (groups.running_sum(x="v"), f"sum(v) OVER ({window_spec})"),
        (
            groups.running_max(x="nullif(v, 9)"),
            f"max(nullif(v, 9)) OVER ({window_spec})",
        ),
        (
            groups.earlier_max(x="v"),
            f"max(v) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        ),
        (
            groups.preceding("x", "v", 12),
            f"collect_list(v) OVER ({window_spec} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)",
        ),
        (
            groups.trailing_sum("x", "v", "day", 4),
            "sum(v) OVER (PARTITION BY k ORDER BY day RANGE 3 PRECEDING)",
        ),
    ]
    for result, window_expr in cases:
        assert_rows_equal(
            result.rows.select("no", "x"),
            collect_rows(timeline.selectExpr("no", window_expr)),
        )


def test_ties_share_a_rank_across_slices(timeline, either_path):
    ranked_df = OrderedGroups.of(timeline, ["k"], ["v"]).rank("place").rows
    expected_df = timeline.selectExpr("*", "rank() OVER (PARTITION BY k ORDER BY v)")
    assert_rows_equal(ranked_df, collect_rows(expected_df))


def test_as_of_join_never_matches_future_records(spark, rng, either_path):
    history = {(rng.choice([1, 1, 2]), rng.randrange(5, 30)): i for i in range(20)}
    facts = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([7, rng.randrange(35)]))
        for _ in range(120)
    ]

    def lookup_as_of(key, day):
        candidates = [
            (since, v) for (k, since), v in history.items() if k == key and since <= day
        ]
        return max(candidates, default=(None, None))

    entries = [(*key, v) for key, v in history.items()]
    entries = create_literal_df(spark, entries, "k int, since int, v int")
    joined_df = as_of_join(
        create_literal_df(spark, facts, "k int, day int"), "day", entries, "since", "k"
    )
    assert_rows_equal(joined_df, [(*fact, *lookup_as_of(*fact)) for fact in facts])


def test_row_numbering_spreads_identical_rows_across_partitions(
    spark, rng, small_groups_are_hot
):
    values = [rng.choice([50, rng.randrange(100)]) for _ in range(800)]
    df = create_literal_df(spark, [(v,) for v in values], "v int").repartition(8)
    numbered_df = add_row_numbers(df, [F.desc("v")], "no")
    assert collect_rows(numbered_df) == list(enumerate(sorted(values, reverse=True), 1))
    assert (
        numbered_df.filter("v = 50").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_quantiles_are_exact(timeline, either_path):
    groups = defaultdict(list)
    for key, value in collect_rows(timeline.select("k", "v")):
        groups[key].append(value)
    quantiles = {"low": 0.0, "third": 0.3, "median": 0.5, "high": 1.0}
    assert_rows_equal(
        compute_exact_quantiles(timeline, ["k"], "v", quantiles),
        [
            (k, len(v), *np.quantile(v, list(quantiles.values())).tolist())
            for k, v in groups.items()
        ],
    )


def test_frequent_pairs_have_exact_cooccurrence_counts(spark, rng, either_path):
    sizes = [2, 3, 3, 4, 4, 4, 4, 6, 7, 8, 9, 12, 14]
    groups = {
        group_id: rng.sample(range(14), size) for group_id, size in enumerate(sizes)
    }
    rows = [
        (group_id, member) for group_id, members in groups.items() for member in members
    ]
    pairs_df = find_cooccurring_pairs(
        create_literal_df(spark, rows + rows[:4], "g int, m int"), ["g"], "m", 4
    )
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    assert_rows_equal(
        pairs_df.groupBy("first", "second").count().filter("count >= 4"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 4],
    )


def test_single_large_group_does_not_cause_pair_explosion(spark):
    large_group_df = spark.range(200_000).selectExpr("0 AS g", "id AS m")
    small_group_df = create_literal_df(spark, [(1, 5), (1, 6)], "g int, m bigint")
    assert_rows_equal(
        find_cooccurring_pairs(large_group_df.union(small_group_df), ["g"], "m", 2),
        [(0, 5, 6), (1, 5, 6)],
    )


def test_join_output_grows_linearly_when_member_is_in_every_oversized_group(spark):
    def measure_join_rows(num_groups):
        squads_df = spark.range(num_groups * 33).selectExpr(
            "id div 33 AS g", "if(id % 33 = 0, 0, id div (5 * 33) * 33 + id % 33) AS m"
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            count_df = (
                find_cooccurring_pairs(squads_df, ["g"], "m", 5).groupBy().count()
            )
            assert count_df.collect() == [(num_groups * 33 * 32 // 2,)]
        return count_join_output_rows(count_df)

    assert measure_join_rows(1_000) <= 2.05 * measure_join_rows(500)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_pairs_match_brute_force(spark, rng, max_edits):
    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "😀"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_names = [
        "".join(rng.choices("abcé ", k=length))
        for length in (0, 2, 4, 5, 9, 13, 17, 40)
    ]
    rows = [
        (i, rng.choice([1, 1, 2, None]), add_typos(rng.choice(base_names)))
        for i in range(240)
    ]
    expected = [
        (id_a, id_b, block_a, distance)
        for (id_a, block_a, name_a), (id_b, block_b, name_b) in combinations(rows, 2)
        if block_a
        and block_a == block_b
        and (distance := edit_distance(name_a, name_b)) <= max_edits
    ]
    df = create_literal_df(spark, rows, "no int, born int, name string")
    assert_rows_equal(find_similar_pairs(df, "no", "born", "name", max_edits), expected)


def test_connected_components_handle_long_chains_and_large_groups(spark, rng):
    chain = rng.sample(range(100, 400), 300)
    rows = [
        (member, f"link {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(member, "crowd") for member in range(500, 600)] + [
        (7, "alone"),
        (7, "alone"),
    ]
    components_df = connected_components(
        create_literal_df(spark, rows, "m int, g string"), "m", "g"
    )
    expected = [7], chain, range(500, 600)
    assert_rows_equal(
        components_df,
        [(member, min(component)) for component in expected for member in component],
    )


def test_hop_distances_use_shortest_paths_and_exclude_unreachable_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(connectivity, "LEVELS_PER_TABLE", 2)
    ring = [
        (member, (member + offset) % 11) for member in range(11) for offset in (0, 1)
    ]
    memberships_df = create_literal_df(spark, [*ring, (99, 99)], "m int, g int")
    distances_df = compute_hop_distances(
        create_literal_df(spark, [(0,)], "m int"), memberships_df, "m", ["g"]
    )
    assert_rows_equal(
        distances_df, [(member, min(member, 11 - member)) for member in range(11)]
    )


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [range(start, start + 7) for start in range(0, 35, 7)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[-1] + 2) % 35, 1) for clique in cliques] + [
        (80, 81, 1)
    ]
    nodes_by_community = defaultdict(set)
    edges_df = create_literal_df(spark, edges, "source int, target int, weight int")
    for node, community in collect_rows(
        detect_communities(edges_df).select("node", "community")
    ):
        nodes_by_community[community].add(node)
    assert sorted(nodes_by_community.values(), key=min) == [
        *map(set, cliques),
        {80, 81},
    ]


def test_solver_converges_within_query_limit_for_tightly_coupled_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_systems, "MAX_QUERIES", 6)
    weights = np.array([[0, 50_000, 0], [50_000, 0, 3], [0, 3, 0]])
    diagonal = 2 + weights.sum(axis=1)
    rhs = [401.0, -400.5, 2.5]
    equations = list(zip(range(3), diagonal.tolist(), rhs, strict=True))
    edges = [(*pair, int(weight)) for pair, weight in np.ndenumerate(weights) if weight]
    solution_df = sparse_systems.solve_diagonally_dominant(
        create_literal_df(spark, equations, "node int, diagonal int, total double"),
        create_literal_df(spark, edges, "source int, target int, weight int"),
        margin=2,
    )
    expected = np.linalg.solve(np.diag(diagonal) - weights, rhs)
    assert [value for _, value in sorted(collect_rows(solution_df))] == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("size", [0, 1, 4, 1500])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "SITES_PER_CELL", 40)
    generator = np.random.default_rng(3)
    points = generator.exponential(size=(size, 3)) * generator.integers(
        0, 2, size=(size, 3)
    )
    df = create_literal_df(
        spark, list(enumerate(points.tolist())), "no bigint, v array<double>"
    )
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    neighbours_df = nearest_neighbours(df, "no", "v", 5)
    assert_rows_equal(
        neighbours_df.drop("neighbour_id"),
        [
            (i, *ranked)
            for i in range(size)
            for ranked in enumerate(np.sort(distances[i])[1:6], 1)
        ],
    )
    rows = collect_rows(neighbours_df)
    assert len({(i, j) for i, _, j, _ in rows if i != j}) == len(rows)
    assert all(distances[i, j] == pytest.approx(distance) for i, _, j, distance in rows)


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    def predict_with_label(row_7_label):
        label_expr = (
            f"CASE id WHEN 7 THEN {row_7_label} WHEN 8 THEN NULL ELSE 3 * id + 1 END"
        )
        predictions_df = predict_out_of_fold(
            spark.range(2000), label_expr, ["id", "NULL", "5"], "id"
        )
        return dict(collect_rows(predictions_df))

    baseline = predict_with_label(22)
    with_outlier = predict_with_label(10**6)
    assert with_outlier[7] == pytest.approx(baseline[7], rel=1e-9)
    assert [baseline[8], baseline[1000]] == pytest.approx([25, 3001], abs=5)
