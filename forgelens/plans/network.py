"""Analyses of the bipartite graph of repositories and contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import PULL, PUSH
from forgelens.operators.centrality import bipartite_pagerank
from forgelens.operators.communities import TOLERANCE, detect_communities
from forgelens.operators.components import connected_components
from forgelens.operators.joins import skew_join
from forgelens.operators.neighbors import find_jaccard_neighbors
from forgelens.operators.ranking import row_numbers
from forgelens.plans.flatten import filter_event_types
from forgelens.plans.staging import filter_human_events, standardize_valid_rows
from forgelens.scratch import materialize


def human_repo_events(
    raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Keep valid non-bot events with a non-empty login and repository name."""
    events = standardize_valid_rows(
        filter_human_events(raw, bot_rule), "repo_name", "actor_login"
    )
    return events.filter((col("actor_login") != "") & (col("repo_name") != ""))


def contribution_links(
    raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Return the distinct (`repo_name`, `actor_login`) pairs from non-bot events."""
    return (
        human_repo_events(raw, bot_rule).select("repo_name", "actor_login").distinct()
    )


def code_links(raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Return the contribution links from push and pull request events."""
    return contribution_links(filter_event_types(raw, [PUSH, PULL]), bot_rule)


def rank_repos_by_pagerank(links: DataFrame, iterations: int = 20) -> DataFrame:
    """Score repositories by PageRank in the graph of repositories and contributors."""
    ranks = bipartite_pagerank(links, "repo_name", "actor_login", iterations)
    return ranks.withColumnsRenamed({"degree": "contributors", "score": "hub_score"})


def related_repos(links: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Find each repository's `k` nearest neighbors by Jaccard similarity of contributors."""
    memberships = links.select(
        col("repo_name").alias("item"), col("actor_login").alias("member")
    )
    return find_jaccard_neighbors(memberships, k, min_shared).withColumnsRenamed(
        {"item": "repo_name", "other": "related_repo", "rank": "neighbor_rank"}
    )


def collaboration_components(links: DataFrame) -> DataFrame:
    """Find the connected components of repositories linked by shared contributors."""
    repos, indexed_links = _index_repos(links)
    # Linking a contributor's repositories to one anchor gives the same components as all pairs.
    anchors = indexed_links.groupBy("member").agg(F.min("node").alias("b"))
    edges = skew_join(indexed_links.withColumnRenamed("node", "a"), anchors, "member")
    return _with_group_name_and_size(repos, connected_components(edges), "component")


def repo_communities(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Detect communities of repositories that share more contributors than expected by chance."""
    repos, indexed_links = _index_repos(links)
    return _with_group_name_and_size(
        repos, detect_communities(indexed_links, tolerance), "community"
    )


def _index_repos(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign repository node ids in name order and convert links to (`node`, `member`) pairs."""
    links = materialize(links)
    repo_names = links.select("repo_name").distinct()
    repos = materialize(row_numbers(repo_names, [], ["repo_name"], "node"))
    indexed_links = links.join(repos, "repo_name").select(
        "node", col("actor_login").alias("member")
    )
    return repos, indexed_links


def _with_group_name_and_size(
    repos: DataFrame, labels: DataFrame, group_col: str
) -> DataFrame:
    """Add each group's name (its minimum `repo_name`) and size. Unlabeled nodes are singletons."""
    members = materialize(
        repos.join(labels, "node", "left").select(
            "repo_name", coalesce("label", "node").alias("label")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("repo_name").alias(group_col), count("*").alias(f"{group_col}_repos")
    )
    return skew_join(members, groups, "label").drop("label")
