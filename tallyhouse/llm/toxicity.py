"""Detect toxic passages as maximal scoring segments over token log-odds.

A word's log-odds compare its frequency in toxic and clean texts. They are estimated with
hierarchical Dirichlet priors: a word's prior is centred on the estimate for its longest stem, that
stem's prior on the next shorter stem, and so on. Rare and unseen words thus back off to their stems.

Every maximal segment that is unlikely in clean text of the same length is a toxic *passage*. Their
negative log E-values are aggregated into the text's *evidence*, which logistic calibration maps to
a probability. The null distribution and calibration curve are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chunks import ChunkCache, split_at_white_space
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.segments import NullDistribution, maximal_segments
from tallyhouse.llm.shingles import shingle_sets
from tallyhouse.llm.storage import Materializer, scratch
from tallyhouse.llm.tasks import map_columns, cache_per_worker
from tallyhouse.operators.joins import broadcast_if_small

FOLDS = 4
STEM_LENGTHS = range(3, 9)
TEXT_BYTES_PER_TASK = 8 * 1024 * 1024

_WORD = r"[\p{L}\p{M}\p{N}]+"
_WORD_END = "$"
_PREDICTION_SCHEMA = (
    "score double, passages array<struct<start: long, end: long, e_value: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and priors for :func:`train_toxicity`.

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and the ``max_features``
    most frequent words and stems. These limits bound all broadcast and collected data.

    A prior has a pseudocount of ``firm_prior``, reduced to ``loose_prior`` once the likelihood-ratio
    statistic against its mean reaches ``min_deviance``. Words with log-odds below ``min_log_odds``
    are treated as non-toxic, and each one lowers a segment's score by ``gap_cost``.
    """

    max_examples: int = 200_000
    max_features: int = 200_000
    firm_prior: float = 15.0
    loose_prior: float = 1.0
    min_deviance: float = 12.0
    min_log_odds: float = 2.0
    gap_cost: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem weights, the null distribution, and logistic calibration coefficients."""

    features: list[str]
    weights: np.ndarray
    chance: NullDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels``, using only text features.

    Null ids, texts and labels are skipped, and an id with both labels counts as toxic. Texts with
    the same MinHash, which are mostly duplicates and near-duplicates, count once per label.
    Without examples of both classes, the model classifies nothing as toxic.
    """
    id_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    sampled_labels = (
        id_labels.filter("y IN (0, 1)")
        .groupBy("id")
        .agg(F.max("y").alias("y"))
        .orderBy(F.xxhash64("id"))
        .limit(config.max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).dropna()
    labelled = texts.join(F.broadcast(sampled_labels), "id").drop("id")
    with scratch(docs.sparkSession) as materialize:
        examples = _build_training_examples(labelled, materialize)
        features, counts = _feature_counts(examples, config.max_features)
        parents = _parent_stem_indices(features)
        totals = counts.sum(0)
        out_of_fold_weights = np.stack(
            [_fit_feature_weights(totals - fold, parents, config) for fold in counts]
        )
        scored = materialize(_scan_out_of_fold(examples, features, out_of_fold_weights))
        null_dist = _fit_null_distribution(scored.filter("y = 0"), config.min_log_odds)
        calibration = _fit_calibration_curve(scored, null_dist)
    return ToxicityModel(
        features, _fit_feature_weights(totals, parents, config), null_dist, *calibration
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row's full text, returning its id, a ``score`` from 0 to 1 and its ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points and an ``e_value``: the expected
    number of segments scoring at least as high in clean text of the same length. Text without toxic
    words, including null or empty text, scores below 0.5. Rows are scored independently, and other
    columns are ignored.
    """
    get_scorer = cache_per_worker(
        docs.sparkSession, _build_word_scorer, model.features, model.weights[None]
    )
    null_dist = model.chance
    intercept = model.intercept
    slope = model.slope

    def predict(utf8: bytes, scores: np.ndarray) -> tuple[float, list]:
        segments = maximal_segments(scores)
        evidence = _compute_evidence(
            null_dist, [score for _, _, score in segments], len(scores)
        )
        significant = [
            (start, end, math.exp(-neg_log_e))
            for start, end, score in segments
            if (neg_log_e := null_dist.surprise(score, len(scores))) > 0
        ]
        offsets = (
            [word.span() for word in regex.finditer(_WORD, _decode_utf8(utf8))]
            if significant
            else []
        )
        passages = [
            (offsets[start][0], offsets[end - 1][1], e) for start, end, e in significant
        ]
        return 1 / (1 + math.exp(-intercept - slope * evidence)), passages

    def predict_batch(texts: pa.Array) -> Iterable[tuple]:
        return zip(
            *map(predict, texts.to_pylist(), get_scorer()(texts, [0] * len(texts)))
        )

    texts = docs.select(
        id_column, text_or_empty(text_column).cast("binary").alias("utf8")
    )
    return map_columns(texts, ["utf8"], predict_batch, _PREDICTION_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below 0.5, keeping all columns."""
    nested = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return score_toxicity(nested, model, "row").filter("score < 0.5").select("row.*")


def _build_word_scorer(
    features: list[str], weights: np.ndarray
) -> Callable[[pa.Array, list[int]], list[np.ndarray]]:
    """Build a function that scores each text's words using a given row of ``weights`` per text."""
    feature_index = {feature: index for index, feature in enumerate(features)}
    find_words = regex.compile(_WORD).findall

    def encode_chunk(chunk: bytes) -> bytes:
        ids = [
            feature_index.get(word + _WORD_END) or _longest_stem(feature_index, word)
            for word in map(str.lower, find_words(_decode_utf8(chunk)))
        ]
        return pack(f"<{len(ids)}i", *ids)

    cache = ChunkCache(encode_chunk)

    def score_words(texts: pa.Array, weight_rows: list[int]) -> list[np.ndarray]:
        encoded = cache.translate(split_at_white_space(texts))
        return [
            weights[row][np.frombuffer(ids, "<i4")]
            for ids, row in zip(encoded, weight_rows)
        ]

    return score_words


def _decode_utf8(utf8: bytes) -> str:
    return utf8.decode(errors="replace")


def _longest_stem(feature_index: dict[str, int], word: str) -> int:
    for length in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
        if index := feature_index.get(word[:length]):
            return index
    return 0


def _parent_stem_indices(features: list[str]) -> np.ndarray:
    feature_index = {feature: index for index, feature in enumerate(features)}
    return np.array(
        [_longest_stem(feature_index, feature[:-1]) for feature in features]
    )


def _with_minhash(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    return texts, [int(shingles[:1].sum()) for shingles in shingle_sets(texts, 3)]


def _build_training_examples(
    labelled: DataFrame, materialize: Materializer
) -> DataFrame:
    """Deduplicate by MinHash and label ``y``, keeping the minimum ``text``, and assign a ``fold``.

    Texts with a unique MinHash (``family``) need no deduplication and are never shuffled.
    """
    hashed = map_columns(labelled, ["text"], _with_minhash, "text string, family long")
    texts = materialize(hashed.withColumn("n_bytes", F.octet_length("text")))
    duplicate_hashes = (
        texts.groupBy("family").count().filter("count > 1").select("family")
    )
    duplicate_lookup = broadcast_if_small(materialize(duplicate_hashes))
    unique, duplicates = (
        texts.join(duplicate_lookup, "family", how) for how in ("anti", "semi")
    )
    deduplicated = materialize(
        duplicates.groupBy("family", "y").agg(F.min("text").alias("text"))
    )
    examples = unique.drop("n_bytes").unionByName(deduplicated)

    # Sampling a large corpus leaves many tiny files, too small for map-side word aggregation.
    n_bytes = texts.select(F.sum("n_bytes")).first()[0] or 0
    n_cores = labelled.sparkSession.sparkContext.defaultParallelism
    coalesced = examples.coalesce(
        max(n_cores, math.ceil(n_bytes / TEXT_BYTES_PER_TASK))
    )
    return coalesced.select("y", "text", F.pmod("family", F.lit(FOLDS)).alias("fold"))


def _feature_counts(
    examples: DataFrame, max_features: int
) -> tuple[list[str], np.ndarray]:
    """Return the features and counts by fold, label and feature. Words count once per text.

    Feature 0 is the empty stem, shared by all words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    occurrences = examples.select(
        F.expr("2 * fold + y AS cell"), F.explode(words).alias("w")
    )
    count_columns = [f"n{cell}" for cell in range(2 * FOLDS)]
    word_counts = occurrences.groupBy("w").agg(
        *(
            F.count_if(F.col("cell") == cell).alias(name)
            for cell, name in enumerate(count_columns)
        )
    )
    stems = (F.when(F.length("w") >= n, F.substring("w", 1, n)) for n in STEM_LENGTHS)
    total = sum(map(F.col, count_columns))
    is_frequent = total > 2
    # Whole-word counts are already final, so rare words only need to contribute to their stems.
    whole_word = F.when(is_frequent, F.concat("w", F.lit(_WORD_END)))
    features = F.explode(F.array(F.lit(""), *stems, whole_word))
    table = (
        word_counts.withColumn("feature", features)
        .filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(is_frequent)
        .orderBy(total.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    if not table.num_rows:
        return [""], np.zeros((FOLDS, 2, 1))
    counts = np.stack([table[name].to_numpy() for name in count_columns]).reshape(
        FOLDS, 2, -1
    )
    return table["feature"].to_pylist(), counts


def _fit_feature_weights(
    counts: np.ndarray, parents: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Estimate each feature's weight from its counts in clean and toxic texts."""
    totals = counts.sum(0)
    observed = np.where(counts > 0, counts / np.maximum(totals, 1), 1)
    base_rates = (counts[:, :1] + 1) / (totals[0] + 2)
    posterior = np.repeat(base_rates, len(parents), axis=1)
    for _ in range(len(STEM_LENGTHS) + 1):
        prior = posterior[:, parents]
        deviance = 2 * (counts * np.log(observed / prior)).sum(0)
        is_significant = deviance >= config.min_deviance
        prior_strength = np.where(is_significant, config.loose_prior, config.firm_prior)
        posterior = (counts + prior_strength * prior) / (totals + prior_strength)
    clean, toxic = np.log(posterior / base_rates)
    return np.where(
        toxic - clean >= config.min_log_odds, toxic - clean, -config.gap_cost
    )


def _scan_out_of_fold(
    examples: DataFrame, features: list[str], weights: np.ndarray
) -> DataFrame:
    get_scorer = cache_per_worker(
        examples.sparkSession, _build_word_scorer, features, weights
    )

    def score_batch(texts: pa.Array, folds: pa.Array) -> tuple[list, list]:
        word_scores = get_scorer()(texts, folds.to_pylist())
        segments = [
            [score for _, _, score in maximal_segments(scores)]
            for scores in word_scores
        ]
        return list(map(len, word_scores)), segments

    return map_columns(
        examples, ["text", "fold"], score_batch, "n_tokens long, segments array<double>"
    )


def _fit_null_distribution(clean_df: DataFrame, floor: float) -> NullDistribution:
    excess = F.aggregate("segments", F.lit(0.0), lambda acc, score: acc + score - floor)
    totals = clean_df.select(
        F.sum("n_tokens"), F.sum(F.size("segments")), F.sum(excess)
    ).first()
    return NullDistribution.fit(floor, *(total or 0 for total in totals))


def _compute_evidence(
    null_dist: NullDistribution, scores: list[float], n_tokens: int
) -> float:
    """Return log1p of the summed softplus of -log(E); insignificant segments contribute little."""
    neg_log_e_values = [null_dist.surprise(score, n_tokens) for score in scores]
    return math.log1p(np.logaddexp(0, neg_log_e_values).sum()) if scores else 0.0


def _fit_calibration_curve(
    scored: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Fit a logistic regression of the label on the evidence and return its intercept and slope.

    A weak prior keeps them finite when the classes are perfectly separable or there is no evidence.
    """

    def compute_batch_evidence(
        segments: pa.Array, n_tokens: pa.Array
    ) -> list[list[float]]:
        rows = zip(segments.to_pylist(), n_tokens.to_pylist())
        return [[_compute_evidence(null_dist, *row) for row in rows]]

    table = map_columns(
        scored, ["segments", "n_tokens"], compute_batch_evidence, "evidence double"
    ).toArrow()
    design_matrix = np.column_stack(
        [np.ones(table.num_rows), table["evidence"].to_numpy()]
    )
    labels = table["y"].to_numpy()
    coefficients = np.zeros(2)
    l2_penalty = 0.5
    prior_mean = np.array([-3.0, 2.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (probs - labels) + l2_penalty * (
            coefficients - prior_mean
        )
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return min(float(coefficients[0]), -0.1), max(float(coefficients[1]), 0.0)
