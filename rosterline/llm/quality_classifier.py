"""Score document quality with a linear-chain conditional random field (Lafferty et al., 2001) over lines.

Each line is labelled good or bad. Its unary score is a linear function of its own and its neighbours' features,
and a pairwise coupling term favours equal labels on adjacent lines. With two states, each forward or backward
message is a single log-odds value, so inference is vectorised across a batch of chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.batches import (
    configure_arrow_batch_size,
    run_starts,
    split_batches,
    text_chunk_slices,
)
from rosterline.llm.expressions import or_empty
from rosterline.llm.line_features import N_FEATURES, extract_line_features
from rosterline.llm.optimise import Adam, sigmoid

# Training splits documents into chains of at most this many lines. Scoring always uses the whole document.
CHAIN_LINES = 32

_WIDTH = 3 * N_FEATURES

# Log-odds large enough to clamp a line to its known label.
_CERTAIN_LOG_ODDS = 50.0

# Labels are document-level, so adjacent lines rarely differ in training. Without stronger L2 penalties, the model
# would weight neighbours above the line itself and miss a bad block inside a good document.
_OWN_PENALTY = 1e-4
_NEIGHBOUR_PENALTY = 1e-2
_COUPLING_PENALTY = 1e-2


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: line and neighbour feature weights, the bias towards good, and the pairwise coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and the probability that each of its non-blank lines is good."""
        lines = extract_line_features(texts)
        p_good, _ = forward_backward(
            lines.with_neighbours() @ self.weights + self.bias,
            lines.owners,
            self.coupling,
        )
        doc_lengths = np.bincount(lines.owners, lines.lengths, len(texts))
        scores = np.bincount(
            lines.owners, lines.lengths * p_good, len(texts)
        ) / np.maximum(doc_lengths, 1)
        line_scores = pa.ListArray.from_arrays(
            np.searchsorted(lines.owners, np.arange(len(texts) + 1)), p_good
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def forward_backward(
    logits: np.ndarray, chain_ids: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each line is good and that each adjacent pair shares a label.

    Args:
        logits: the unary log-odds of each line.
        chain_ids: the chain each line belongs to. Lines of the same chain must be contiguous.
    """
    forward = _forward_messages(logits, chain_ids, coupling)
    backward = _forward_messages(logits[::-1], chain_ids[::-1], coupling)[::-1]
    same_chain = ~run_starts(chain_ids)[1:]
    left = forward[:-1][same_chain]
    right = backward[1:][same_chain]
    p_same_label = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - logits), p_same_label


def train_line_crf(
    documents: DataFrame, labels: DataFrame, max_chains: int = 6_000, steps: int = 150
) -> LineCrf:
    """Fit the CRF by penalised maximum likelihood, deriving line labels from document labels.

    All lines of a good document are labelled good. In a bad document, lines of at least its mean line length are
    labelled bad. The rest are left unlabelled, because headers and footers are often fine.

    Labels with a null id, a null value or no matching text are ignored. If an id has several, the lowest is used.
    With no training data, the model scores every line 0.5.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
        max_chains: the maximum number of training chains, each of up to ``CHAIN_LINES`` lines. Sampling is
            hash-based, so it does not depend on row order.
    """
    configure_arrow_batch_size(documents.sparkSession)
    targets = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    ordered_targets = targets.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id"))
    sample = (
        documents.select("doc_id", or_empty("text").alias("text"))
        .join(F.broadcast(ordered_targets.limit(max_chains)), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("draw"), "good", "text")
        .mapInArrow(
            _training_chains, "draw long, labels array<tinyint>, features array<float>"
        )
        .orderBy(F.xxhash64("draw"))
        .limit(max_chains)
        .toArrow()
    )
    if not len(sample):
        return LineCrf(np.zeros(_WIDTH), 0.0, 0.0)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _WIDTH)
    chain_ids = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["labels"]).to_numpy()
    )
    return _fit(
        features, chain_ids, pc.list_flatten(sample["labels"]).to_numpy(), steps
    )


def score_quality(documents: DataFrame, model: LineCrf) -> DataFrame:
    """Add ``score`` (the expected fraction of a text's characters that are in good lines) and ``line_scores``.

    Blank lines get no score or weight, and a text with no words scores 0. Rows are scored independently, without
    a shuffle. Existing columns with the same names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    configure_arrow_batch_size(documents.sparkSession)
    prediction = F.arrow_udf(score_batch, "score double, line_scores array<double>")(
        or_empty("text")
    )
    return documents.withColumns(
        {"score": prediction["score"], "line_scores": prediction["line_scores"]}
    )


def _positions(chain_ids: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each line within its chain."""
    indices = np.arange(len(chain_ids))
    return indices - np.maximum.accumulate(indices * run_starts(chain_ids))


def _forward_messages(
    logits: np.ndarray, chain_ids: np.ndarray, coupling: float
) -> np.ndarray:
    """Return each line's log-odds given the unary scores of its chain up to and including that line."""
    messages = logits.astype(np.float64)
    is_start = np.append(run_starts(chain_ids), True)
    indices = np.flatnonzero(is_start[:-1])
    while len(indices := indices[~is_start[indices + 1]] + 1):
        previous = messages[indices - 1]
        messages[indices] += np.logaddexp(0, previous + coupling) - np.logaddexp(
            coupling, previous
        )
    return messages


def _training_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents into chains with per-line features and labels: 1 for good, -1 for bad and 0 for unknown."""
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"])
        positions = _positions(lines.owners)
        starts = np.flatnonzero(positions % CHAIN_LINES == 0)
        offsets = np.append(starts, len(positions))
        n_lines, n_chars = (
            np.bincount(lines.owners, weights)[lines.owners]
            for weights in (None, lines.lengths)
        )
        is_good = batch["good"].to_numpy(zero_copy_only=False)[lines.owners]
        labels = np.select(
            [is_good, lines.lengths * n_lines >= n_chars], [1, -1]
        ).astype(np.int8)
        yield pa.record_batch(
            {
                "draw": batch["draw"].to_numpy()[lines.owners[starts]]
                + positions[starts],
                "labels": pa.ListArray.from_arrays(offsets, labels),
                "features": pa.ListArray.from_arrays(
                    offsets * _WIDTH, lines.with_neighbours().ravel()
                ),
            }
        )


def _fit(
    features: np.ndarray, chain_ids: np.ndarray, labels: np.ndarray, steps: int
) -> LineCrf:
    """Fit with Adam. The gradient is the model expectation minus the expectation with known labels clamped."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    inputs = (features - mean) / scale
    penalties = np.repeat(
        [_OWN_PENALTY, _NEIGHBOUR_PENALTY, 0, _COUPLING_PENALTY],
        [N_FEATURES, 2 * N_FEATURES, 1, 1],
    )
    parameters = np.zeros(_WIDTH + 2, np.float32)
    optimiser = Adam(parameters, rate=0.1)
    for _ in range(steps):
        logits = inputs @ parameters[:-2] + parameters[-2]
        free, clamped = (
            forward_backward(logits + shift, chain_ids, parameters[-1])
            for shift in (0, _CERTAIN_LOG_ODDS * labels)
        )
        error = (free[0] - clamped[0]).astype(np.float32)
        gradient = np.append(
            error @ inputs, [error.sum(), (free[1] - clamped[1]).sum()]
        ) / len(labels)
        optimiser.step(gradient + penalties * parameters)
    weights = parameters[:-2].astype(np.float64) / scale
    return LineCrf(
        weights, float(parameters[-2] - mean @ weights), float(parameters[-1])
    )
