"""Graph analyses of repositories and their human contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.communities import TOLERANCE
from forgelens.plans import network
from forgelens.queries.common_sql import with_common_ctes
from forgelens.sources.dataset import Dataset

_LINKS_SQL = """
    SELECT DISTINCT repo_name, actor_login FROM signed
    WHERE NOT bot AND repo_name <> '' AND actor_login <> ''
"""


def _load_contribution_links(spark: SparkSession, folder: str) -> DataFrame:
    return network.contribution_links(Dataset(spark, folder).raw_events())


def related_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find each repository's ten nearest neighbours by Jaccard similarity of contributors."""
    return network.related_repos(_load_contribution_links(spark, folder))


RELATED_REPOS_SQL = with_common_ctes(f"""
    WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM ({_LINKS_SQL}))
    SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared,
           shared / (a.size + b.size - shared) AS similarity,
           rank() OVER (PARTITION BY a.repo_name ORDER BY -similarity, b.repo_name) AS neighbor_rank
    FROM links a JOIN links b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
    GROUP BY 1, 2, a.size, b.size HAVING shared >= 2 QUALIFY neighbor_rank <= 10
""")


def repo_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score repositories by PageRank to identify hubs in the contribution graph."""
    return network.rank_repos_by_pagerank(_load_contribution_links(spark, folder))


REPO_HUB_RANK_SQL = with_common_ctes(f"""
    WITH RECURSIVE edges AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS degree
        FROM (SELECT unnest(['r' || repo_name, 'a' || actor_login]) AS source,
                     unnest(['a' || actor_login, 'r' || repo_name]) AS target
              FROM ({_LINKS_SQL}))),
    scores AS (
        SELECT DISTINCT 0 AS step, source AS node, degree AS neighbors, 1::DOUBLE AS score
        FROM edges
        UNION ALL
        SELECT step + 1, target, count(*), 0.15 + 0.85 * sum(score / degree)
        FROM scores JOIN edges ON source = node WHERE step < 20 GROUP BY step, target)
    SELECT node[2:] AS repo_name, neighbors AS contributors, score AS hub_score
    FROM scores WHERE step = 20 AND node[1] = 'r'
""")


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of repositories linked by human code contributors."""
    return network.collaboration_components(
        network.code_links(Dataset(spark, folder).raw_events())
    )


def repo_communities(
    spark: SparkSession, folder: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities of repositories that share many contributors."""
    return network.repo_communities(_load_contribution_links(spark, folder), tolerance)
