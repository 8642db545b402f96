"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a model trained on the same corpus.

Tokens are whitespace-separated words. Each is masked in turn and predicted from its left and right context. The
softmax is factorised by frequency class (Mikolov et al., 2011): the network predicts the class, and corpus counts
give the word's probability within it. Very frequent words get their own class. Counting and training use every word
of every document, and counts are exact: frequent words are sent to the tasks, and rare words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.batches import split_batches, split_words
from rosterline.llm.expressions import or_empty, words_of
from rosterline.llm.optimise import Adam
from rosterline.llm.window_network import WindowNetwork
from rosterline.llm.workspace import Workspace, broadcast_if_small, most_frequent

# Longer words are treated as rare regardless of frequency, which bounds the vocabulary's memory use in each task.
MAX_WORD_BYTES = 64

# Training rounds per epoch: (first shard, last shard, learning rate), over 16 hash shards of the corpus. Early
# rounds are short so that the replicas converge on the same features before training independently for longer.
_SCHEDULE = ((0, 0, 0.01), (1, 3, 0.01), (4, 15, 0.003))

_STEP_TOKENS = 4096
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, ordered by rank. Per-word arrays have one extra entry shared by all rare words.

    Attributes:
        classes: the frequency class of each word.
        within_class: the log-probability of each word within its class. The last entry assumes a count of 1, so a
            rare word's log count must be added to it.
        class_shares: the fraction of corpus tokens in each class.
        symbols: the input id of each context word: its own if frequent, otherwise its class's. 0 pads document edges.
        counts: the materialised ``count`` of every ``word`` in the corpus. Valid until the Spark application ends.
    """

    words: pa.Array
    classes: np.ndarray
    within_class: np.ndarray
    class_shares: np.ndarray
    symbols: np.ndarray
    counts: DataFrame | None


@dataclass(frozen=True)
class MaskedLm:
    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray


class _Tokens:
    """A tokenised batch of texts, with a context window for each token."""

    def __init__(self, texts: pa.Array, model: MaskedLm) -> None:
        vocabulary = model.vocabulary
        radius = model.network.radius
        self.words, self.owners = split_words(texts)
        self.ranks = (
            pc.index_in(self.words, vocabulary.words)
            .fill_null(len(vocabulary.words))
            .to_numpy()
        )
        self._classes = vocabulary.classes[self.ranks]
        self._places = np.arange(len(self.words)) + (self.owners + 1) * radius
        self._symbols = np.zeros(len(self.words) + (len(texts) + 1) * radius, np.int64)
        self._symbols[self._places] = vocabulary.symbols[self.ranks]
        self._offsets = np.array([*range(-radius, 0), *range(1, radius + 1)])

    def examples(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of contexts and target classes in the given token order."""
        if len(order):
            for indices in np.array_split(order, -(-len(order) // _STEP_TOKENS)):
                yield self._symbols[
                    self._places[indices, None] + self._offsets
                ], self._classes[indices]


def build_vocabulary(
    documents: DataFrame, size: int, classes: int, context_words: int
) -> Vocabulary:
    """Count all words and bin the top ``size`` into classes of similar total count, plus one class for the rest."""
    counts_df = (
        documents.select(F.explode(words_of(or_empty("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    counts_df, corpus_stats = Workspace(documents.sparkSession).keep_measured(
        counts_df, tokens=F.sum("count")
    )
    eligible_words = counts_df.where(F.octet_length("word") <= MAX_WORD_BYTES)
    top_words = most_frequent(eligible_words, "count", "word", size).toArrow()
    counts = top_words["count"].to_numpy()
    bins = np.unique(
        (np.cumsum(counts) - counts) * (classes - 1) // max(counts.sum(), 1),
        return_inverse=True,
    )[1]
    # Add one to the rare-word count so that unseen words never get zero probability.
    counts = np.append(counts, (corpus_stats.tokens or 0) - counts.sum() + 1)
    bins = np.append(bins, bins.max(initial=-1) + 1)
    totals = np.bincount(bins, counts)
    within_class = np.log(counts / totals[bins])
    within_class[-1] = -np.log(totals[-1])
    ranks = np.arange(len(counts))
    n_embedded = min(context_words, len(top_words))
    symbols = 1 + np.where(ranks < n_embedded, ranks, n_embedded + bins)
    return Vocabulary(
        top_words["word"].combine_chunks(),
        bins,
        within_class,
        totals / totals.sum(),
        symbols,
        counts_df,
    )


def train_masked_lm(
    documents: DataFrame,
    radius: int = 2,
    vocabulary_size: int = 2**17,
    classes: int = 64,
    context_words: int = 4096,
    epochs: int = 1,
) -> MaskedLm:
    """Train on all documents. Each round trains one replica per partition and takes their token-weighted average.

    Duplicate rows are counted each time. Only the network parameters and frequent words are collected to the driver,
    and the arguments bound their size. A corpus with no words yields a model that gives every word probability 1.

    Args:
        vocabulary_size: the number of most frequent words sent to tasks. Other word counts stay in a DataFrame.
        context_words: the number of most frequent words that get their own embedding.
    """
    vocabulary = build_vocabulary(documents, vocabulary_size, classes, context_words)
    network = WindowNetwork(
        int(vocabulary.symbols.max()) + 1, len(vocabulary.class_shares), radius
    )
    model = MaskedLm(
        vocabulary, network, network.initial_parameters(vocabulary.class_shares)
    )
    for first_shard, last_shard, rate in _SCHEDULE * epochs:
        train_df = documents.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(16)).between(first_shard, last_shard)
        )
        replicas = train_df.select(or_empty("text").alias("text")).mapInArrow(
            partial(_train_replica, model=_serializable_model(model), rate=rate),
            "tokens long, parameters array<float>",
        )
        avg_parameters = (
            replicas.select(
                "tokens", F.posexplode("parameters").alias("number", "value")
            )
            .groupBy("number")
            .agg(
                (F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens"))
                .cast("float")
                .alias("value")
            )
            .toArrow()
        )
        if len(avg_parameters):
            model = replace(
                model, parameters=avg_parameters.sort_by("number")["value"].to_numpy()
            )
    return model


def score_pseudo_likelihood(documents: DataFrame, model: MaskedLm) -> DataFrame:
    """Score each document independently, returning one row per input row.

    Returns:
        ``doc_id``, ``n_tokens``, ``log_likelihood`` (the sum of each token's natural log-probability given its
        context) and ``pseudo_perplexity``. For a text with no words, the last three are 0, 0 and null.
    """
    scores = documents.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    ).mapInArrow(
        partial(_score, model=_serializable_model(model)),
        "doc_id long, n_tokens long, base double, rare array<string>",
    )
    # doc_id may be null or duplicated, so add a surrogate key and materialise it to keep it stable.
    scores = Workspace(documents.sparkSession).keep(
        scores.withColumn("row", F.monotonically_increasing_id())
    )
    # The base score assumes a count of 1 for each rare word, so only higher counts need a correction.
    repeated_words = broadcast_if_small(
        model.vocabulary.counts.where("count > 1"), 1 + F.octet_length("word") / 16
    )
    corrections = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(repeated_words, "word")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("gain"))
    )
    return (
        scores.join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("log_likelihood"),
        )
        .withColumn(
            "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )
    )


def _serializable_model(model: MaskedLm) -> MaskedLm:
    """Return a copy of the model without its word counts DataFrame, which cannot be sent to executors."""
    return replace(model, vocabulary=replace(model.vocabulary, counts=None))


def _train_replica(
    batches: Iterator[pa.RecordBatch], model: MaskedLm, rate: float
) -> Iterator[pa.RecordBatch]:
    parameters, n_tokens = model.parameters.copy(), 0
    optimiser = Adam(parameters, rate)
    rng = np.random.default_rng(0)
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        tokens = _Tokens(batch["text"], model)
        n_tokens += len(tokens.ranks)
        for contexts, targets in tokens.examples(rng.permutation(len(tokens.ranks))):
            optimiser.step(model.network.gradient(parameters, contexts, targets))
    if n_tokens:
        parameter_array = pa.ListArray.from_arrays([0, len(parameters)], parameters)
        yield pa.record_batch({"tokens": [n_tokens], "parameters": parameter_array})


def _score(
    batches: Iterator[pa.RecordBatch], model: MaskedLm
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        tokens = _Tokens(batch["text"], model)
        minibatches = tokens.examples(np.arange(len(tokens.ranks)))
        class_log_probs = [
            model.network.log_probabilities(model.parameters, *minibatch)
            for minibatch in minibatches
        ]
        token_log_probs = (
            np.concatenate([[], *class_log_probs])
            + model.vocabulary.within_class[tokens.ranks]
        )
        is_rare = tokens.ranks == len(model.vocabulary.words)
        offsets = np.searchsorted(tokens.owners[is_rare], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.bincount(tokens.owners, minlength=len(batch)),
                "base": np.bincount(tokens.owners, token_log_probs, len(batch)).astype(
                    np.float64
                ),
                "rare": pa.ListArray.from_arrays(offsets, tokens.words.filter(is_rare)),
            }
        )
