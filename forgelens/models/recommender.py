"""Repository recommendations from who works where, and on which topics.

A repository belongs to several circles: each of its topics, the community of repositories that
share their people with it, and one that holds all. Communities are learned from every link between
a person and a repository, without ever pairing repositories.

A repository's score for a person is the best product, over its circles, of the circle's share in
the person's work and the repository's share in the circle's contributors. The best scores are
found without scoring every pair, since only a circle's first untouched repositories can have one.
For most people these lie in the circle's front, its few most popular repositories, and one task
finds all their offers. Those who work on more are searched to any depth, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
)

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import MIN_ACTIVITY
from forgelens.functions.measures import top_name_by
from forgelens.functions.repos import normalize_topics
from forgelens.operators.communities import detect_communities
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import row_numbers, top_k
from forgelens.plans.network import human_repo_events
from forgelens.plans.staging import dedup_events, having, standardize_valid_rows
from forgelens.scratch import materialize, materialize_all, materialize_measured

# No cleaned topic is empty or starts with a space, so these cannot clash with a real one.
_CATCH_ALL = ""
_COMMUNITY = " community "

_PAIR = ["actor_login", "repo_id"]

# The bits of a long integer. A circle's front has one place for each.
_BITS = 64
# A link grows into dozens of scores, so its shuffled bytes understate the work of a task.
_LINKS_PER_TASK = 50_000


def recommend_repos(
    raw: DataFrame,
    metadata: DataFrame,
    k: int = 10,
    min_activity: int = MIN_ACTIVITY,
    rule: BotRule = DEFAULT_BOT_RULE,
) -> DataFrame:
    """Offer every human contributor the `k` best active repositories that they have not touched."""
    active, visits = materialize_all(
        _active_repos(raw, min_activity),
        human_repo_events(raw, rule).select(*_PAIR, "repo_name").distinct(),
    )
    fits_front = col("breadth") + k <= _BITS
    touched, counts = materialize_measured(
        _build_interactions(visits, active), links=count_if(fits_front)
    )
    circles = _circles(touched, metadata)
    standings = _rank_repos_in_groups(touched, active, circles)
    fronts, leaders = _build_top_repo_indexes(standings, active)

    def best(scored: DataFrame, names: DataFrame) -> DataFrame:
        rank = "recommendation_rank"
        ranked = top_k(scored, ["actor_login"], [desc("score"), "repo_id"], k, rank)
        return ranked.join(names, "repo_id").select(*_PAIR, "repo_name", "score", rank)

    cores = raw.sparkSession.sparkContext.defaultParallelism
    narrow = (
        touched.filter(fits_front)
        .join(circles, "repo_id", "left")
        .join(leaders.drop("repo_name"), "repo_id", "left")
        .repartition(max(cores, counts["links"] // _LINKS_PER_TASK), "actor_login")
    )
    deep = _score_fallback_candidates(
        touched.filter(~fits_front), circles, standings, k
    )
    return best(_score_top_candidates(narrow, fronts, k), leaders).unionByName(
        best(deep, active)
    )


def _active_repos(raw: DataFrame, min_activity: int) -> DataFrame:
    """Return the ids that have more than `min_activity` events, each with its latest name.

    A name that several of them end on belongs to the one that was seen last.

    An id has no more events than rows, and no fewer than its rows have different marks, since
    repeats get the same one. Repeats are removed only where these bounds leave the answer open.
    """
    rows = standardize_valid_rows(raw.filter(col("repo_name") != ""), "repo_id")
    mark = expr(f"shiftleft(1L, pmod(hash(event_id, created_at), {_BITS}))")
    last_seen = col("last_seen")
    possible = materialize(
        rows.groupBy("repo_id", "repo_name")
        .agg(
            count("*").alias("rows"),
            bit_or(mark).alias("marks"),
            F.max(unix_micros("created_at")).alias("last_seen"),
        )
        .groupBy("repo_id")
        .agg(
            F.sum("rows").alias("rows"),
            (bit_count(bit_or("marks")) > min_activity).alias("certain"),
            top_name_by("repo_name", by=last_seen).alias("repo_name"),
            F.max(last_seen).alias("last_seen"),
        )
        .filter(col("rows") > min_activity)
    )
    doubtful = materialize(possible.filter(~col("certain")).select("repo_id"))
    counted = (
        dedup_events(rows.join(doubtful, "repo_id", "semi")).groupBy("repo_id").count()
    )
    return (
        possible.join(counted.filter(col("count") <= min_activity), "repo_id", "anti")
        .groupBy("repo_name")
        .agg(top_name_by("repo_id", by=last_seen).alias("repo_id"))
    )


def _build_interactions(visits: DataFrame, active: DataFrame) -> DataFrame:
    """Pair people with the repositories they acted on, by id or, as ids can be missing, by name.

    `breadth` is the person's number of repositories.
    """
    by_name = (
        visits.withColumnRenamed("repo_id", "own_id")
        .join(active, "repo_name")
        .filter(~col("own_id").eqNullSafe(col("repo_id")))
        .drop("own_id")
    )
    pairs = having(visits, "repo_id").unionByName(by_name).select(_PAIR).distinct()
    breadths = pairs.groupBy("actor_login").agg(count("*").alias("breadth"))
    return skew_join(pairs, breadths, "actor_login")


def _circles(touched: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each repository's `topics` and the name of its `community`."""
    communities = detect_communities(
        touched.select(_PAIR).toDF("member", "node")
    ).select(
        col("node").alias("repo_id"),
        concat(lit(_COMMUNITY), "label").alias("community"),
    )
    listing = metadata.select("repo_id", normalize_topics().alias("topics"))
    return materialize(listing.join(communities, "repo_id", "full"))


def _explode_by_group(tagged: DataFrame) -> DataFrame:
    """Repeat rows that have `topics` and a `community` once for each `circle`."""
    own = concat(coalesce("topics", array()), array("community", lit(_CATCH_ALL)))
    return having(tagged.withColumn("circle", explode(own)), "circle").drop(
        "topics", "community"
    )


def _rank_repos_in_groups(
    touched: DataFrame, active: DataFrame, circles: DataFrame
) -> DataFrame:
    """Return each active repository's `place` in its circles, and its `share` in their crowds."""
    crowds = touched.groupBy("repo_id").agg(count("*").alias("crowd"))
    # One more than the true count, so that a repository that only bots work on has a place too.
    entries = active.join(crowds, "repo_id", "left").select(
        "repo_id", (coalesce("crowd", lit(0)) + 1).alias("crowd")
    )
    listed = _explode_by_group(entries.join(circles, "repo_id", "left"))
    placed = row_numbers(listed, ["circle"], [desc("crowd"), "repo_id"], "place")
    volumes = placed.groupBy("circle").agg(F.sum("crowd").alias("volume"))
    share = (col("crowd") / col("volume")).alias("share")
    return materialize(
        skew_join(placed, volumes, "circle").select("circle", "place", "repo_id", share)
    )


def _build_top_repo_indexes(standings: DataFrame, active: DataFrame) -> list[DataFrame]:
    """Store the first places of all circles in two ways.

    Each circle has its `repos` and their `shares` in order. Each of those repositories has its
    name and its `seats`, a map from a circle to the bit of its place there.
    """
    first = standings.filter(col("place") <= _BITS)
    in_order = sort_array(collect_list(struct("place", "repo_id", "share")))
    return materialize_all(
        first.groupBy("circle").agg(
            in_order["repo_id"].alias("repos"), in_order["share"].alias("shares")
        ),
        first.groupBy("repo_id", "circle")
        .agg(bit_or(expr("shiftleft(1L, int(place) - 1)")).alias("seat"))
        .groupBy("repo_id")
        .agg(map_from_entries(collect_list(struct("circle", "seat"))).alias("seats"))
        .join(active, "repo_id"),
    )


def _score_top_candidates(links: DataFrame, fronts: DataFrame, k: int) -> DataFrame:
    """Score the untouched repositories of the fronts that can be among a person's `k` best.

    A circle's places down to `depth` hold at least `k` untouched ones. The score at that depth is
    therefore a floor, below which nothing counts in any circle of that person.
    """
    weight, floor = col("weight"), col("floor")
    own_floor = weight * try_element_at("shares", col("depth"))
    promising = (
        _explode_by_group(links)
        .groupBy("actor_login", "circle")
        .agg(
            (count("*") / F.max("breadth")).alias("weight"),
            bit_or(coalesce(col("seats")[col("circle")], lit(0))).alias("taken"),
        )
        .withColumn("depth", bit_count("taken") + max(k, 1))
        .join(fronts.drop("repos"), "circle")
        .withColumns({"ceiling": weight * col("shares")[0], "floor": own_floor})
        .drop("shares")
        .withColumn("floor", F.max(floor).over(Window.partitionBy("actor_login")))
        .fillna(0.0, ["floor"])
        .filter(col("ceiling") >= floor)
    )
    return (
        promising.join(fronts, "circle")
        .select(
            "*", posexplode(F.slice("repos", 1, col("depth"))).alias("index", "repo_id")
        )
        .withColumn("score", weight * col("shares")[col("index")])
        .filter((col("score") >= floor) & (bit_get("taken", "index") == 0))
        .groupBy(_PAIR)
        .agg(F.max("score").alias("score"))
    )


def _score_fallback_candidates(
    touched: DataFrame, circles: DataFrame, standings: DataFrame, k: int
) -> DataFrame:
    """Score, for each circle of each person, enough of its leaders to leave `k` untouched ones."""
    paged = standings.withColumn("page", ceil(col("place") / k))
    depth = col("own_repos") + k
    score = (col("own_repos") / col("breadth")) * col("share")
    return (
        _explode_by_group(touched.join(circles, "repo_id", "left"))
        .groupBy("actor_login", "breadth", "circle")
        .agg(count("*").alias("own_repos"))
        .withColumn("page", explode(sequence(lit(1), ceil(depth / k))))
        .join(paged, ["circle", "page"])
        .filter(col("place") <= depth)
        .select(*_PAIR, score.alias("score"))
        .unionByName(touched.select(_PAIR), allowMissingColumns=True)
        .groupBy(_PAIR)
        .agg(
            F.max("score").alias("score"),
            every(col("score").isNotNull()).alias("untouched"),
        )
        .filter("untouched")
        .drop("untouched")
    )
