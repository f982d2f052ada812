"""Tests for the graph algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pytest

from forgelens.operators.ancestry import find_roots
from forgelens.operators.centrality import bipartite_pagerank
from forgelens.operators.neighbors import HubClasses, find_jaccard_neighbors
from forgelens.plans import network
from forgelens.queries import network as queries
from forgelens.queries.common_sql import with_common_ctes
from tests.builders import create_df, values
from tests.comparison import run_sql

LINKS_SCHEMA = "repo_name string, actor_login string"


def generate_skewed_links(seed, num_repos=70, num_actors=60):
    """Return random (repo, actor) links skewed towards a few high-degree repos and actors."""
    rng = random.Random(seed)
    return {
        (f"r{repo}", f"p{actor}")
        for repo in range(num_repos)
        for actor in range(num_actors)
        if rng.random() < max(0.8 / (1 + actor), 0.5 / (1 + repo))
    }


def load_human_links(data_dir, condition="true"):
    sql = with_common_ctes(f"""
        SELECT DISTINCT repo_name, actor_login FROM signed
        WHERE NOT bot AND repo_name <> '' AND actor_login <> '' AND {condition}
    """)
    return {tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()}


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def reference_connected_components(links):
    components = {repo: frozenset([repo]) for repo, _ in links}
    for repos in group_pairs((actor, repo) for repo, actor in links).values():
        merged = frozenset().union(*map(components.get, repos))
        components |= dict.fromkeys(merged, merged)
    return sorted((repo, min(group), len(group)) for repo, group in components.items())


def compute_modularity(links, repo_labels):
    """Return bipartite modularity, assigning each actor to the community that maximizes it."""
    volume = Counter(repo_labels[repo] for repo, _ in links)
    gain = 0
    for repos in group_pairs((actor, repo) for repo, actor in links).values():
        counts = Counter(map(repo_labels.get, repos))
        gain += max(
            n - len(repos) * volume[label] / len(links) for label, n in counts.items()
        )
    return gain / len(links)


def assert_exact_nearest_neighbors(spark, links, min_shared, hub_reach):
    members_by_item = group_pairs(links)
    expected = []
    for item, left in members_by_item.items():
        top_k = sorted(
            (-len(left & right) / len(left | right), other, len(left & right))
            for other, right in members_by_item.items()
            if other != item and len(left & right) >= min_shared
        )[:4]
        expected += [
            (item, n, other, shared, -s)
            for n, (s, other, shared) in enumerate(top_k, 1)
        ]
    links_df = create_df(spark, links, "item string, member string")
    result_df = find_jaccard_neighbors(links_df, 4, min_shared, hub_reach)
    assert values(result_df, "item", "rank", "other", "shared", "similarity") == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("seed", "min_shared", "hub_reach"),
    [(0, 2, 1000), (1, 2, 12), (2, 1, 6), (3, 3, 3)],
)
def test_nearest_neighbors_are_exact_for_any_hub_threshold(
    spark, seed, min_shared, hub_reach
):
    assert_exact_nearest_neighbors(
        spark, generate_skewed_links(seed), min_shared, hub_reach
    )


def test_candidate_pairs_from_overlapping_hubs_are_pruned_per_block(spark, monkeypatch):
    def spy(*args):
        results.append(original(*args))
        return results[-1]

    rng = random.Random(6)
    links = {
        (f"r{r}", f"p{p}") for r in range(800) for p in range(20) if rng.random() < 0.5
    }
    original, results = HubClasses.promising_pairs, []
    monkeypatch.setattr(HubClasses, "promising_pairs", spy)
    assert_exact_nearest_neighbors(spark, links, min_shared=2, hub_reach=64)
    (candidates_df,) = results
    assert candidates_df.count() < 0.1 * 800**2
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[member#\d+, row#\w+, column#\w+\]", plan)


@pytest.mark.parametrize(
    ("iterations", "edges_per_task"), [(1, 1000), (5, 4), (6, 1000)]
)
def test_pagerank_matches_reference_power_iteration(spark, iterations, edges_per_task):
    links = generate_skewed_links(4)
    graph = group_pairs([*links, *((actor, repo) for repo, actor in links)])
    scores = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        scores = {
            n: 0.15 + 0.85 * sum(scores[m] / len(graph[m]) for m in graph[n])
            for n in graph
        }
    result_df = bipartite_pagerank(
        create_df(spark, links, LINKS_SCHEMA),
        "repo_name",
        "actor_login",
        iterations,
        0.85,
        edges_per_task,
    )
    expected = {repo: scores[repo] for repo, _ in links}
    assert dict(values(result_df, "repo_name", "score")) == pytest.approx(expected)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = {(f"chain{n + step}", f"p{n}") for n in range(150) for step in (0, 1)}
    star = {(f"star{n}", "hub") for n in range(100)}
    # An actor and a repository with the same name must remain separate vertices.
    links = chain | star | {("alone", "star1")}
    df = network.collaboration_components(create_df(spark, links, LINKS_SCHEMA))
    assert values(
        df, "repo_name", "component", "component_repos"
    ) == reference_connected_components(links)


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_connected_components_query_matches_reference(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    links = load_human_links(
        data_dir, "event_type IN ('PushEvent', 'PullRequestEvent')"
    )
    df = queries.collaboration_components(spark, data_dir)
    assert values(
        df, "repo_name", "component", "component_repos"
    ) == reference_connected_components(links)


def test_detects_planted_communities_despite_cross_community_links(spark):
    rng = random.Random(5)
    links = {
        (f"team{team}/{repo}", f"p{team}-{actor}")
        for team in range(5)
        for actor in range(30)
        for repo in rng.sample(range(8), 4)
    }
    links |= {(f"team{(team + 1) % 5}/0", f"p{team}-0") for team in range(5)}
    result_df = network.repo_communities(create_df(spark, links, LINKS_SCHEMA))
    expected = sorted({(repo, repo[:6] + "0", 8) for repo, _ in links})
    assert values(result_df, "repo_name", "community", "community_repos") == expected


def test_communities_do_not_depend_on_partitioning(spark):
    def detect_communities(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        df = network.repo_communities(
            create_df(session, generate_skewed_links(7), LINKS_SCHEMA)
        )
        return values(df, "repo_name", "community")

    assert detect_communities(2) == detect_communities(7)


def test_communities_split_giant_component(spark, medium):
    links = load_human_links(medium)
    repo_labels = dict(
        values(queries.repo_communities(spark, medium), "repo_name", "community")
    )
    assert repo_labels.keys() == group_pairs(links).keys()
    assert max(Counter(repo_labels.values()).values()) < len(repo_labels) / 3
    assert compute_modularity(links, repo_labels) > 0.5


def test_every_repo_has_exactly_one_community_on_messy_data(spark, messy):
    result_df = queries.repo_communities(spark, messy)
    assert values(result_df, "repo_name") == sorted(
        group_pairs(load_human_links(messy))
    )


def test_find_roots_handles_deep_chains_missing_parents_and_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 70))]
    edge_cases = [
        (100, 999),
        (101, 100),
        (200, 200),
        (201, 202),
        (202, 201),
        (203, 202),
    ]
    df = find_roots(
        create_df(spark, chain + edge_cases, "id long, parent long"), "id", "parent"
    )
    assert values(df, "id", "root", "depth") == [
        *((n, 0, n) for n in range(70)),
        (100, 999, 1),
        (101, 999, 2),
        *((n, None, None) for n in range(200, 204)),
    ]
