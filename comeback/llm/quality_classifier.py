"""Scores text quality with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count ratio between good
and bad texts, the vector is L2-normalized, and a linear model is fitted with hinge loss by dual coordinate descent
(Hsieh et al., 2008). Each task optimizes the dual variables of its own examples, and the tasks' weight updates are
summed after every round (Ma et al., 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import ConvergenceError
from comeback.llm.frames import with_struct_fields
from comeback.llm.texts import (
    Texts,
    Words,
    byte_classes,
    to_list_array,
    mix64,
    hash_ngrams,
    map_texts,
    is_run_start,
    to_struct_array,
)
from comeback.session import Staging, cached

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 20_000
INDICATORS_PER_SHARD = 4_000_000
PASSES_PER_ROUND = 5
MAX_ROUNDS = 200
# Noisy labels keep the loss high, so a duality gap that is small relative to the objective also counts as converged.
RELATIVE_GAP = 0.015

# Tokens are runs of letters and digits, or of ASCII punctuation.
TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")
TOKEN_NGRAMS = (1, 2)

# A word's shape encodes the classes of its first and last bytes and whether it repeats the previous word. Shape n-grams
# generalize to words and languages that are absent from the training data.
SHAPE_BYTES = np.frombuffer(
    byte_classes(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[.,]"), np.uint8
)
SHAPE_NGRAMS = (1, 2, 3, 4)

# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.95.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with one log-count ratio and one weight per hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `margin`, `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

        Only `text` is read, without truncation. Null or empty text has no n-grams, so its margin is the bias. Rows are
        scored independently: duplicate rows get equal scores, and empty input returns an empty result.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))
        margin = map_texts(
            lambda texts: QualityModel(**broadcast_params.value).margins(texts),
            "margin double",
            F.col("text"),
        )
        return (
            with_struct_fields(docs, margin)
            .withColumn("score", 1 / (1 + F.exp(-SCORE_SLOPE * F.col("margin"))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        )

    def margins(self, texts: Texts) -> pa.StructArray:
        features, text_indices = indicators(texts)
        values = _normalize_feature_values(self.ratios, features, text_indices)
        return to_struct_array(
            margin=np.bincount(
                text_indices, values * self.weights[features], len(texts)
            )
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
    tolerance: float = 1e-3,
    indicators_per_shard: int = INDICATORS_PER_SHARD,
) -> QualityModel:
    """Fit the model to the texts of `docs` that `labels` (doc_id, label) marks as good (1) or bad (0).

    At most `max_training_rows` labelled documents are used, sampled by a hash of their id. `cost` is the SVM C
    parameter, which trades hinge loss against regularization. Training stops when the duality gap is at most
    `tolerance * cost` per example or `RELATIVE_GAP` of the objective, and raises `ConvergenceError` if it never is.

    Null ids, invalid labels, ids with conflicting labels and labels without a document are ignored. Null text is
    treated as empty, and duplicate rows count once. With no training examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    features = map_texts(
        lambda texts: to_list_array(*indicators(texts), len(texts)),
        "array<int>",
        F.col("text"),
    )
    with Staging(docs.sparkSession) as staging:
        labelled = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        examples = staging.stage(
            labelled.select("doc_id", "label", features.alias("features"))
        )
        num_examples, num_indicators = examples.agg(
            F.count("*"), F.sum(F.size("features"))
        ).first()
        ratios = _log_count_ratios(examples)
        if not num_examples:
            return QualityModel(ratios, np.zeros_like(ratios), 0.0)
        weights = _fit_dual_coordinate_descent(
            examples,
            ratios,
            num_indicators // indicators_per_shard + 1,
            cost,
            tolerance * cost * num_examples,
        )
    return QualityModel(ratios, weights[:-1], float(weights[-1]))


def indicators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return (features, text indices) for the distinct hashed n-grams of each text, sorted by text index."""
    keys = [
        text_indices << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).astype(np.int64)
        for hashes, text_indices in _iter_ngrams(texts)
    ]
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[is_run_start(sorted_keys)]
    return (distinct_keys & 2**FEATURE_BITS - 1).astype(
        np.int32
    ), distinct_keys >> FEATURE_BITS


def _iter_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = texts.words(TOKEN_BYTES)
    words = texts.words()
    for hashes, text_indices, lengths in (
        (tokens.hashes(), tokens.owners(), TOKEN_NGRAMS),
        (_hash_word_shapes(words), words.owners(), SHAPE_NGRAMS),
    ):
        for length in lengths:
            yield hash_ngrams(hashes, text_indices, length)


def _hash_word_shapes(words: Words) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    first_class = SHAPE_BYTES[data[words.starts]]
    last_class = SHAPE_BYTES[data[words.ends - 1]]
    return mix64(
        (
            first_class << 4
            | last_class << 1
            | is_run_start(words.hashes(), words.owners())
        ).astype(np.uint64)
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute log-count ratios with add-one smoothing over observed n-grams. Unseen ones get 0 and have no effect."""
    by_feature = examples.select(
        "label", F.explode("features").alias("feature")
    ).groupBy("feature")
    counts = by_feature.agg(F.sum("label") + 1, F.sum(1 - F.col("label")) + 1).toArrow()
    features, pos_counts, neg_counts = (values.to_numpy() for values in counts.columns)
    ratios = np.zeros(2**FEATURE_BITS)
    ratios[features] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _normalize_feature_values(
    ratios: np.ndarray, features: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    values = ratios[features]
    norms = np.sqrt(np.bincount(text_indices, values * values))
    return values / np.where(norms > 0, norms, 1)[text_indices]


def _fit_dual_coordinate_descent(
    examples: DataFrame,
    ratios: np.ndarray,
    num_shards: int,
    cost: float,
    max_gap: float,
) -> np.ndarray:
    """Return the fitted weights, bias last. Only the weights and one dual variable per example persist across rounds.

    N-grams shared across shards slow convergence, so each round extrapolates from the previous result with Nesterov
    momentum. The primal objective oscillates, so the duality gap is measured from the best weights so far.
    """
    sc = examples.sparkSession.sparkContext
    best_weights = start = weights = np.zeros(len(ratios) + 1)
    best_objective, start_duals, duals = np.inf, {}, {}
    with cached(
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), num_shards)).repartition(
            num_shards, "shard"
        )
    ) as sharded:
        for round_index in range(MAX_ROUNDS):
            state = sc.broadcast((ratios, start, start_duals))
            updates = (
                sharded.groupBy("shard")
                .applyInArrow(
                    lambda shard: _optimize_shard(
                        shard, *state.value, num_shards, cost
                    ),
                    "shard int, loss double, duals binary, change binary",
                )
                .collect()
            )
            state.destroy()
            if (
                objective := start @ start / 2
                + cost * sum(update.loss for update in updates)
            ) < best_objective:
                best_weights, best_objective = start, objective
            prev_weights, prev_duals = weights, duals
            weights = start + sum(
                np.frombuffer(update.change) for update in sorted(updates)
            )
            duals = {update.shard: np.frombuffer(update.duals) for update in updates}
            gap = (
                best_objective
                + weights @ weights / 2
                - sum(map(np.sum, duals.values()))
            )
            if gap <= max(max_gap, RELATIVE_GAP * best_objective):
                return best_weights
            momentum = round_index / (round_index + 3)
            start = weights + momentum * (weights - prev_weights)
            start_duals = {
                shard: values + momentum * (values - prev_duals.get(shard, 0))
                for shard, values in duals.items()
            }
    raise ConvergenceError(
        f"The duality gap is still {gap:.3g} after {MAX_ROUNDS} rounds."
    )


def _optimize_shard(
    shard: pa.Table,
    ratios: np.ndarray,
    start: np.ndarray,
    duals_by_shard: dict,
    num_shards: int,
    cost: float,
) -> pa.Table:
    """Run coordinate descent on a shard and return its hinge loss at `start`, new dual variables and weight delta.

    The local subproblem assumes that every shard makes the same update, which makes it safe to sum their deltas.
    """
    shard_id = shard["shard"][0].as_py()
    rows = sorted(
        zip(
            shard["doc_id"].to_pylist(),
            shard["label"].to_pylist(),
            shard["features"].to_numpy(),
        ),
        key=lambda row: (row[0], row[2].tobytes()),
    )
    vectors = []
    for _, label, features in rows:
        values = np.append(
            _normalize_feature_values(
                ratios, features, np.zeros(len(features), np.int64)
            ),
            1.0,
        ) * (2 * label - 1)
        vectors.append((np.append(features, len(ratios)), values, values @ values))

    loss = sum(
        max(0.0, 1 - start[features] @ values) for features, values, _ in vectors
    )
    weights = start.copy()
    duals = duals_by_shard.get(shard_id, np.zeros(len(rows))).copy()
    # Seed from the duals so that the example order varies between rounds but is deterministic on task retries.
    rng = np.random.default_rng([shard_id, xxhash.xxh3_64_intdigest(duals)])
    for _ in range(PASSES_PER_ROUND):
        for index in rng.permutation(len(vectors)):
            features, values, squared_norm = vectors[index]
            dual = min(
                max(
                    duals[index]
                    + (1 - weights[features] @ values) / (num_shards * squared_norm),
                    0.0,
                ),
                cost,
            )
            if dual != duals[index]:
                weights[features] += num_shards * (dual - duals[index]) * values
                duals[index] = dual
    delta = (weights - start) / num_shards
    update = {
        "shard": np.int32(shard_id),
        "loss": float(loss),
        "duals": duals.tobytes(),
        "change": delta.tobytes(),
    }
    return pa.Table.from_pylist([update])
