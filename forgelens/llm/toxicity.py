"""Toxic passage detection using maximal scoring segments and extreme-value statistics.

Each word is scored by its learned log-odds of appearing in toxic text. One linear scan finds all
maximal scoring segments. In clean text their scores have an exponential tail, so a text of n words
is expected to contain K n exp(-λ S) segments scoring at least S (Karlin and Altschul, 1990).
This gives a significance test for passages at any text length, and a logistic function maps their
combined evidence to the document score. Scoring requires no shuffle.

Scores depend only on the text, so IDs may be null or duplicated and every row gets a result. Texts
with no significant passage, including empty ones, get the lowest score. Null labels are ignored,
and documents with conflicting labels are treated as toxic. If either class has no examples, the
lexicon is empty and all texts get the same score; with no labels at all, they are treated as clean.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    lit,
    log,
    log1p,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelens.llm.columns import sanitize_utf8, total
from forgelens.llm.frames import (
    extend_schema,
    map_rows,
    store,
    materialize_with_metrics,
)
from forgelens.llm.lexicon import (
    DEFAULT_MIN_LOG_ODDS,
    MIN_G_STATISTIC,
    background_score,
    distinct_tokens,
    fit_logistic,
    log_odds,
    scan,
    g_statistic,
)
from forgelens.llm.minhash import LshBanding, ngram_hashes
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k
from forgelens.sources import folders

# Per-token scores, and the background score for out-of-vocabulary tokens.
Lexicon = tuple[dict[str, float], float]

_NUM_FOLDS = 5
_CLASS_LABELS = ("toxic", "clean")
# Token counts are pre-aggregated over this many texts before the shuffle.
_COUNT_BATCH_SIZE = 1000
# Pseudo-observations (clean with no evidence, toxic with strong evidence) keep the slope positive.
_PRIOR_POINTS = [(0.0, False, 1.0), (5.0, True, 1.0)]

_SEGMENT_SCHEMA = (
    "struct<start: int, end: int, start_char: int, end_char: int, score: double>"
)
_MODEL_SCHEMA = """scores map<string, double>, background double, rate double, decay double,
    max_expected double, intercept double, slope double"""


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    At most `max_examples` labelled documents are sampled by ID hash, and the model keeps its
    `max_tokens` most significant tokens. These two limits bound the size of every broadcast.
    `prior` is the Dirichlet pseudocount per token. A passage is significant if clean text of the
    same length is expected to contain at most `max_expected` such passages.
    """

    max_examples: int = 200_000
    max_tokens: int = 50_000
    prior: float = 1.0
    max_expected: float = 0.05


@dataclass(frozen=True)
class CleanScoreDistribution:
    """Null distribution of segments in clean text: per-word `rate` and exponential score `decay`."""

    rate: float
    decay: float
    max_expected: float

    def passages(self) -> Column:
        """Return the `segments` that are significant given `n_words`, each with its `p_value`."""

        def e_value(segment: Column) -> Column:
            excess = segment["score"] - DEFAULT_MIN_LOG_ODDS
            return self.rate * col("n_words") * exp(-self.decay * excess)

        significant = F.filter(
            "segments", lambda segment: e_value(segment) <= self.max_expected
        )
        return transform(
            significant,
            lambda segment: segment.withField("p_value", -expm1(-e_value(segment))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained lexicon and its calibration parameters."""

    lexicon: Lexicon
    tail: CleanScoreDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, its `score` from 0 to 1, `n_words` and toxic `passages`.

        Each passage has a `score`, a `p_value`, a word range [`start`, `end`) and a character
        range [`start_char`, `end_char`). All offsets are zero-based.
        """
        texts = docs.select(
            "doc_id", lit(0).alias("lexicon"), sanitize_utf8().alias("text")
        )
        scanned = _scan_texts(texts, "doc_id", [self.lexicon]).withColumn(
            "passages", self.tail.passages()
        )
        score = 1 / (
            1
            + exp(
                -self.intercept - self.slope * _combine_passage_scores(col("passages"))
            )
        )
        return scanned.select("doc_id", score.alias("score"), "n_words", "passages")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so later jobs can score without the labels."""
        row = (*self.lexicon, *astuple(self.tail), self.intercept, self.slope)
        folders.create_small_df(
            spark, [row], StructType.fromDDL(_MODEL_SCHEMA)
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        scores, background, *tail, intercept, slope = spark.read.parquet(path).first()
        return cls(
            (scores, background), CleanScoreDistribution(*tail), intercept, slope
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Calibration is out-of-fold: each example is scanned with a lexicon trained without it.
    """
    examples = _deduplicate_examples(
        store(_sample_labelled_examples(docs, labels, config.max_examples))
    )
    *fold_lexicons, full_lexicon = _train_lexicons(examples, config)
    is_clean = ~col("toxic")
    excess = total(
        transform("segments", lambda segment: segment["score"] - DEFAULT_MIN_LOG_ODDS),
        "double",
    )
    scanned, metrics = materialize_with_metrics(
        _scan_texts(
            examples.withColumnRenamed("fold", "lexicon"), "toxic", fold_lexicons
        ),
        words=F.sum(when(is_clean, col("n_words"))),
        segments=F.sum(when(is_clean, size("segments"))),
        excess=F.sum(when(is_clean, excess)),
    )
    # Add-one smoothing shrinks the decay toward 1, its value for true log-odds.
    n_words, n_segments, excess = (
        1 + (metrics[name] or 0) for name in ("words", "segments", "excess")
    )
    tail = CleanScoreDistribution(
        n_segments / n_words, round(n_segments / excess, 6), config.max_expected
    )
    histogram = (
        scanned.groupBy(F.round(_combine_passage_scores(tail.passages()), 2), "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(
        full_lexicon, tail, *fit_logistic(sorted(histogram) + _PRIOR_POINTS)
    )


def _combine_passage_scores(passages: Column) -> Column:
    """Combine passage p-values as in Fisher's method and log-scale the result."""
    neg_log_p_values = transform(
        passages, lambda passage: -log(greatest(passage["p_value"], lit(1e-300)))
    )
    return log1p(total(neg_log_p_values, "double"))


def _scan_texts(
    texts: DataFrame, passthrough_col: str, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Scan each `text` with the lexicon at its row's `lexicon` index, keeping `passthrough_col`."""
    broadcast_lexicons = texts.sparkSession.sparkContext.broadcast(lexicons)

    def scan_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for value, lexicon_index, text in rows:
            yield value, *scan(text, *broadcast_lexicons.value[lexicon_index])

    extra_fields = f"n_words bigint, segments array<{_SEGMENT_SCHEMA}>"
    return map_rows(
        texts.select(passthrough_col, "lexicon", "text"),
        scan_rows,
        extend_schema(texts, [passthrough_col], extra_fields),
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most `limit` labelled IDs and return one text for each."""
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(store(sampled_labels)), "doc_id"
    )
    return top_k(texts, ["doc_id"], ["text"], 1, "version").select(
        "doc_id",
        "toxic",
        pmod(F.hash("doc_id"), lit(_NUM_FOLDS)).alias("fold"),
        sanitize_utf8().alias("text"),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each class so their benign words do not appear predictive."""
    banding = LshBanding(bands=6, rows=3)

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, toxic, text in rows:
            yield doc_id, toxic, banding.band_hashes(ngram_hashes(text, 5))

    texts = examples.select("doc_id", "toxic", "text")
    signatures = store(
        map_rows(
            texts,
            hash_rows,
            extend_schema(texts, ["doc_id", "toxic"], "bands array<long>"),
        )
    )
    bands = signatures.select("doc_id", "toxic", explode("bands").alias("band"))
    min_ids = bands.groupBy("toxic", "band").agg(F.min("doc_id").alias("first"))
    duplicates = skew_join(bands, min_ids, ["toxic", "band"]).filter(
        col("doc_id") != col("first")
    )
    return examples.join(
        broadcast(store(duplicates.select("doc_id").distinct())), "doc_id", "anti"
    )


def _count_tokens_by_fold(examples: DataFrame) -> DataFrame:
    """Return the document frequency of each `token` by class and fold."""

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        while True:
            counters: dict[tuple[int, bool], Counter] = defaultdict(Counter)
            for fold, toxic, text in islice(rows, _COUNT_BATCH_SIZE):
                counters[fold, toxic].update(distinct_tokens(text))
            if not counters:
                return
            for group, counter in counters.items():
                yield *group, list(counter), list(counter.values())

    def count_docs(label: str, fold: int) -> Column:
        in_group = (col("fold") == fold) & (col("toxic") == (label == "toxic"))
        return F.sum(when(in_group, col("texts")).otherwise(0)).alias(f"{label}_{fold}")

    schema = "fold int, toxic boolean, tokens array<string>, texts array<int>"
    partial_counts = map_rows(
        examples.select("fold", "toxic", "text"), count_tokens, schema
    )
    agg_exprs = [
        count_docs(label, fold) for label in _CLASS_LABELS for fold in range(_NUM_FOLDS)
    ]
    token_counts = partial_counts.select(
        "fold", "toxic", inline(arrays_zip("tokens", "texts"))
    )
    return token_counts.groupBy(col("tokens").alias("token")).agg(*agg_exprs)


def _train_lexicons(examples: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all examples."""
    counts = _count_tokens_by_fold(examples)
    count_cols = counts.columns[1:]
    counts, totals = materialize_with_metrics(
        counts, **{name: F.sum(name) for name in count_cols}
    )

    def fit_lexicon(folds: list[int]) -> Lexicon:
        toxic, clean = (
            sum(col(f"{label}_{fold}") for fold in folds) for label in _CLASS_LABELS
        )
        total_toxic, total_clean = (
            sum(totals[f"{label}_{fold}"] or 0 for fold in folds)
            for label in _CLASS_LABELS
        )
        if not (total_toxic and total_clean):
            return {}, background_score(0, 0)
        toxic_fraction = total_toxic / (total_toxic + total_clean)
        score = log_odds(toxic, clean, toxic_fraction, config.prior)
        g_stat = g_statistic(toxic, clean, toxic_fraction)
        top_tokens = (
            counts.filter((score >= DEFAULT_MIN_LOG_ODDS) & (g_stat >= MIN_G_STATISTIC))
            .orderBy(g_stat.desc(), "token")
            .limit(config.max_tokens)
            .select(
                "token",
                score.alias("score"),
                toxic.alias("toxic"),
                clean.alias("clean"),
            )
            .collect()
        )
        toxic_rate = sum(row.toxic for row in top_tokens) / total_toxic
        clean_rate = sum(row.clean for row in top_tokens) / total_clean
        return {row.token: row.score for row in top_tokens}, background_score(
            toxic_rate, clean_rate
        )

    folds = range(_NUM_FOLDS)
    return [
        fit_lexicon([fold for fold in folds if fold != held_out])
        for held_out in [*folds, None]
    ]
