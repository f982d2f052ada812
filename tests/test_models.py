"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy
import pytest
from pyspark.sql.functions import col, lit, md5, pmod, xxhash64

from forgelens.days import start_of_day
from forgelens.models import recommender
from forgelens.models.bot_detector import predict_bot_probabilities
from forgelens.models.clusters import contributor_segments, topic_clusters
from forgelens.models.forecasts import daily_volume_forecast, repo_activity_forecast
from forgelens.models.recommender import recommend_repos
from forgelens.queries import learning
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import LAST_WEEK
from forgelens.schemas import REPO_METADATA
from forgelens.sources.dataset import Dataset
from tests.builders import event, events, create_df, march, values, watching
from tests.comparison import assert_same_rows, run_sql

ORIGIN = LAST_WEEK.first

# Per clustering: the number of clusters, the maximum fraction of unexplained variance, and
# SQL that returns its feature vectors as (key, feature, value) rows.
CLUSTERINGS = {
    "topic_clusters": (
        12,
        0.8,
        """SELECT repo_id, topic, 1 / sqrt(count(*) OVER (PARTITION BY repo_id))
           FROM (SELECT DISTINCT repo_id, lower(trim(unnest(topics), ' ')) AS topic
                 FROM repo_metadata)
           WHERE topic <> ''""",
    ),
    "timezone_clusters": (
        3,
        0.9,
        """SELECT repo_name, hour(created_at), count(*) / n
           FROM (SELECT *, count(*) OVER (PARTITION BY repo_name) AS n FROM signed WHERE NOT bot)
           WHERE n > 10 GROUP BY 1, 2, n""",
    ),
    "contributor_segments": (
        4,
        0.5,
        """SELECT actor_login, coalesce(event_type, '?'),
                  count(*) FILTER (points > 0 OR event_type = 'CreateEvent') / n
           FROM (SELECT *, count(*) OVER (PARTITION BY actor_login) AS n FROM signed WHERE NOT bot)
           WHERE n > 10 GROUP BY 1, 2, n""",
    ),
}


def run_reference_sql(sql, data_dir):
    return run_sql(with_common_ctes(sql), data_dir)


def get_vectors_and_clusters(spark, name, data_dir):
    """Return independently computed feature vectors and the query's cluster label for each."""
    features = run_reference_sql(CLUSTERINGS[name][2], data_dir).to_pandas()
    key, feature, value = features.columns
    vectors = (
        features.pivot(index=key, columns=feature, values=value).fillna(0).sort_index()
    )
    labels = (
        getattr(learning, name)(spark, data_dir)
        .toPandas()
        .set_index(key)
        .cluster.sort_index()
    )
    assert list(labels.index) == list(vectors.index)
    assert set(labels) <= set(range(CLUSTERINGS[name][0]))
    return vectors, labels


@pytest.mark.parametrize("name", CLUSTERINGS)
def test_clusters_are_compact(spark, large, name):
    vectors, labels = get_vectors_and_clusters(spark, name, large)
    centroids = vectors.groupby(labels).mean()
    distances = centroids.apply(
        lambda centroid: ((vectors - centroid) ** 2).sum(axis=1), axis=1
    ).T
    inertia = ((vectors - centroids.loc[labels].to_numpy()) ** 2).to_numpy().sum()
    assert (distances.idxmin(axis=1) == labels).mean() >= 0.95
    assert (
        inertia
        <= CLUSTERINGS[name][1] * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("name", CLUSTERINGS)
def test_identical_vectors_share_a_cluster_on_messy_data(spark, messy, name):
    vectors, labels = get_vectors_and_clusters(spark, name, messy)
    assert len(vectors.assign(cluster=labels).drop_duplicates()) == len(
        vectors.drop_duplicates()
    )


def test_fewer_distinct_points_than_clusters(spark):
    raw_df = create_df(spark, events(11) + events(11, actor_login="tom"))
    assert values(contributor_segments(raw_df), "cluster") == [0, 0]


def test_topic_features_do_not_collide(spark):
    # These two topics would collide under feature hashing with 32,768 buckets.
    rows = [
        {"repo_id": 1, "topics": ["audio-framework"]},
        {"repo_id": 2, "topics": ["kelp-kit"]},
    ]
    assert values(topic_clusters(create_df(spark, rows, REPO_METADATA)), "cluster") == [
        0,
        1,
    ]


def test_bot_detector_ranks_held_out_bots_above_humans(spark, large):
    held_out = (
        learning.bot_behavior_model(spark, large).where("split = 'test'").toPandas()
    )
    bots, humans = (
        held_out.bot_probability[held_out.is_bot == flag] for flag in (True, False)
    )
    assert min(len(bots), len(humans)) >= 30
    assert numpy.greater.outer(bots.to_numpy(), humans.to_numpy()).mean() >= 0.8


def test_bot_detector_has_no_leakage_from_logins_or_held_out_labels(spark, medium):
    dataset = Dataset(spark, medium)
    raw_df = dataset.raw_events()
    flags_df = dataset.actor_flags()
    flipped_df = flags_df.withColumn(
        "is_bot", col("is_bot") != (col("actor_id") % 5 == 0)
    )
    masked_df = raw_df.withColumn("actor_login", md5("actor_login"))
    assert_same_rows(
        predict_bot_probabilities(masked_df, flipped_df).drop("is_bot"),
        predict_bot_probabilities(raw_df, flags_df).drop("is_bot"),
    )


def test_bot_detector_scores_every_active_account_on_messy_data(spark, messy):
    sql = """
        SELECT actor_id, is_bot,
               if(is_bot IS NULL, 'unlabelled', if(actor_id % 5 = 0, 'test', 'train')) AS split
        FROM named LEFT JOIN flags USING (actor_id)
        WHERE actor_id IS NOT NULL GROUP BY ALL HAVING count(*) > 10
    """
    scored_df = learning.bot_behavior_model(spark, messy).where(
        "bot_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("bot_probability"), run_reference_sql(sql, messy))


def test_repo_forecast_beats_last_week_baseline(spark, large):
    pdf = numpy.log1p(
        learning.repo_activity_forecast(spark, large).drop("repo_name").toPandas()
    )
    msle = (pdf.sub(pdf.actual_events, axis=0) ** 2).mean()
    assert msle.forecast_events <= 0.85 * msle.last_week_events


def test_repo_forecast_covers_every_active_repo_on_messy_data(spark, messy):
    sql = """
        SELECT repo_name, count(*) FILTER (week_start = '2024-03-18') AS last_week_events,
               count(*) FILTER (week_start = '2024-03-25') AS actual_events
        FROM named GROUP BY 1 HAVING count(*) FILTER (day < '2024-03-25') > 10
    """
    df = learning.repo_activity_forecast(spark, messy).where(
        "forecast_events BETWEEN 0 AND 1e9"
    )
    assert_same_rows(df.drop("forecast_events"), run_reference_sql(sql, messy))


@pytest.mark.parametrize("repos", [3, 29, 30])
def test_repo_forecast_learns_decline_regardless_of_repo_count(spark, repos):
    rows = [
        row for n in range(repos) for row in events(24, "2024-01-01", repo_name=f"r{n}")
    ]
    forecasts = values(
        repo_activity_forecast(create_df(spark, rows), ORIGIN), "forecast_events"
    )
    # The long-run rate is two events a week.
    assert len(forecasts) == repos and max(forecasts) < 0.3


def test_repo_forecast_falls_back_to_weekly_rate_without_training_data(spark):
    forecast_df = repo_activity_forecast(
        create_df(spark, events(12, march(20))), ORIGIN
    )
    assert values(forecast_df, "forecast_events") == [pytest.approx(12)]


def test_daily_forecast_uses_older_history(spark):
    volumes = [9, 1, 1, 9, 1] + [9] * 10
    rows = [
        r
        for lag, n in enumerate(volumes, 1)
        for r in events(n, ORIGIN - timedelta(7 * lag))
    ]
    assert (
        values(
            daily_volume_forecast(create_df(spark, rows), ORIGIN), "forecast_events"
        )[-1]
        == 9
    )


def test_daily_forecast_beats_historical_mean_baseline(spark, large):
    sql = "SELECT day::TEXT AS day, contributor_type, count(*) AS n FROM signed GROUP BY ALL"
    daily = run_reference_sql(sql, large).to_pandas()
    means = daily[daily.day < str(ORIGIN)].groupby("contributor_type").n.mean()
    forecast = learning.daily_volume_forecast(spark, large).toPandas()
    assert (
        forecast.actual_events.sum()
        == daily[daily.day.isin(map(str, LAST_WEEK))].n.sum()
    )
    baseline_error = (
        (forecast.contributor_type.map(means) - forecast.actual_events).abs().sum()
    )
    assert (
        forecast.forecast_events - forecast.actual_events
    ).abs().sum() <= 0.75 * baseline_error


def test_daily_forecast_covers_every_day_on_messy_data(spark, messy):
    assert (
        learning.daily_volume_forecast(spark, messy)
        .where("forecast_events >= 0")
        .count()
        == 14
    )


@pytest.mark.parametrize("forecast", [repo_activity_forecast, daily_volume_forecast])
def test_future_events_do_not_leak_into_forecast(spark, medium, forecast):
    raw_df = Dataset(spark, medium).raw_events()
    history_df = raw_df.where(col("created_at") < start_of_day(ORIGIN))
    assert_same_rows(
        *(forecast(df, ORIGIN).drop("actual_events") for df in (raw_df, history_df))
    )


def test_recommendations_beat_popularity_baseline_on_held_out_pairs(spark, medium):
    data = Dataset(spark, medium)
    keys = ["actor_login", "repo_id"]
    raw_df = data.raw_events().dropna(subset=["id", "created_at", "repo_name", *keys])
    is_test = pmod(xxhash64(*keys), lit(5)) == 0
    train, test = (
        set(values(raw_df.where(split), *keys)) for split in (~is_test, is_test)
    )
    recommended = set(
        values(recommend_repos(raw_df.where(~is_test), data.repo_metadata()), *keys)
    )

    popular_repos = [
        repo for repo, _ in Counter(repo for _, repo in train).most_common()
    ]
    baseline = {
        (actor, repo)
        for actor in dict(recommended)
        for repo in [repo for repo in popular_repos if (actor, repo) not in train][:10]
    }
    assert len(recommended & test) > 1.5 * len(baseline & test)


@pytest.mark.parametrize("dataset", ["medium", "messy"])
def test_recommendations_are_active_unseen_and_ranked(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = "FROM signed WHERE NOT bot AND actor_login <> '' AND repo_name <> ''"
    seen = defaultdict(set)
    for row in run_reference_sql(sql, data_dir).to_pylist():
        seen[row["actor_login"]] |= {row["repo_id"], row["repo_name"]}
    event_counts = Counter(
        run_reference_sql("FROM named", data_dir)["repo_id"].to_pylist()
    )

    recs = learning.repo_recommendations(spark, data_dir).toPandas()
    for actor, group in recs.sort_values("recommendation_rank").groupby("actor_login"):
        assert list(group.recommendation_rank) == list(
            range(1, group.repo_id.nunique() + 1)
        )
        assert group.score.is_monotonic_decreasing
        assert seen[actor] and seen[actor].isdisjoint(
            [*group.repo_id, *group.repo_name]
        )
    assert min(map(event_counts.get, recs.repo_id)) > 10
    assert dataset == "messy" or len(recs) == 10 * len(seen)


def test_weakly_linked_repo_is_recommended_over_closer_inactive_repos(spark):
    def activity(actors, repo_ids, count=1):
        repos = [{"repo_name": f"r{n}", "repo_id": n} for n in repo_ids] * count
        return [event(actor_login=actor, **repo) for actor in actors for repo in repos]

    rows = (
        activity("abc", range(30))
        + activity("b", [50], 11)
        + activity("stuvwxyz", range(60, 70), 2)
    )
    recs_df = recommend_repos(
        create_df(spark, rows), create_df(spark, [], REPO_METADATA), k=1
    )
    assert values(recs_df.where("actor_login = 'a'"), "repo_id") == [50]


def test_reused_repo_name_is_recommended_under_latest_id(spark):
    rows = [row for day in (1, 2, 3) for row in events(11, march(day), repo_id=day)]
    rows.append(event(actor_login="tom", repo_name="tom/toy", repo_id=9))
    recs_df = recommend_repos(
        create_df(spark, rows), create_df(spark, [], REPO_METADATA)
    )
    assert values(recs_df, "actor_login", "repo_id") == [("tom", 3)]


@pytest.mark.parametrize("k", [3, 61])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, k):
    rng, repos = random.Random(1), range(150)
    topics = {repo: rng.sample("abcdefgh", 3) for repo in repos}
    sizes = [1, 2, 3, 8] * 15 + [61, 62, 120]
    history = {
        f"p{n}": set(rng.sample(repos[: 30 + 2 * n], size))
        for n, size in enumerate(sizes)
    }
    pairs = [(actor, repo) for actor in history for repo in history[actor]]
    popularity = Counter([*repos, *(repo for _, repo in pairs)])
    pairs += [("robot", repo) for repo in repos] * 11
    rows = [
        event(actor_login=login, repo_name=f"r{repo}", repo_id=repo)
        for login, repo in pairs
    ]
    group_rows = [(repo, topics[repo], f" community {repo % 9}") for repo in repos]
    groups_df = create_df(
        spark, group_rows, "repo_id long, topics array<string>, community string"
    )
    monkeypatch.setattr(recommender, "_circles", lambda *_: groups_df)

    repos_by_group = defaultdict(set)
    for repo, repo_topics, community in group_rows:
        for group in (*repo_topics, community, "all"):
            repos_by_group[group].add(repo)
    expected = []
    for actor, seen in history.items():
        scores = defaultdict(float)
        for group in repos_by_group.values():
            weight = len(seen & group) / len(seen)
            group_total = sum(map(popularity.get, group))
            for repo in group - seen:
                scores[repo] = max(
                    scores[repo], weight * (popularity[repo] / group_total)
                )
        top_repos = sorted(scores, key=lambda repo: (-scores[repo], repo))[:k]
        expected += [
            (actor, rank, repo, scores[repo]) for rank, repo in enumerate(top_repos, 1)
        ]

    with watching(recommender, "top_k") as top_k_calls:
        recs_df = recommend_repos(
            create_df(spark, rows), create_df(spark, [], REPO_METADATA), k
        )
    actual = values(recs_df, "actor_login", "recommendation_rank", "repo_id", "score")
    assert actual == sorted(expected)
    assert sum(scored_df.count() for scored_df, *_ in top_k_calls) < 2.5 * len(expected)


def test_deduplicates_only_repos_where_duplicates_could_affect_active_status(spark):
    rows = (
        events(200, repo_name="busy", repo_id=1)
        + events(11, repo_name="just", repo_id=2) * 2
    )
    rows += events(10, repo_name="replayed", repo_id=3) * 30
    rows.append(event(actor_login="tom", repo_name="tom/toy", repo_id=9))
    with watching(recommender, "dedup_events") as calls:
        recs_df = recommend_repos(
            create_df(spark, rows), create_df(spark, [], REPO_METADATA)
        )
    assert values(recs_df, "actor_login", "repo_id") == [("tom", 1), ("tom", 2)]
    assert {3} <= set(values(calls[0][0], "repo_id")) <= {2, 3}
