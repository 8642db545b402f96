"""URL classification by the likelihood ratio of two character models, for rejected and accepted addresses.

Each is a variable-order Markov model over the bytes of an address, with Witten-Bell interpolation: a context is
weighted by how often it was observed, and an unseen context backs off to the next shorter one.
Tasks hold the most frequent contexts in memory. The rest are spilled to a table and fetched with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.batches import (
    flatten_text_bytes,
    eight_byte_grams,
    split_batches,
    text_chunk_slices,
)
from rosterline.llm.expressions import fingerprint, or_empty
from rosterline.llm.optimise import sigmoid
from rosterline.llm.workspace import (
    Workspace,
    annotate,
    broadcast_if_small,
    most_frequent,
)

# Start and end markers for an address. These bytes never occur in UTF-8.
_BEFORE, _AFTER = 0xFF, 0xFE

# An n-gram is packed into one integer: a leading 1, the context bytes, then the predicted byte.
MAX_ORDER = 6

_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class MarkovModel:
    """P(byte | context) = ``direct`` of the n-gram + ``backoff`` of the context * P(byte | shorter context).

    N-grams and contexts are sorted, and end with a sentinel entry for unknown keys.

    Attributes:
        stored: each spilled ``context`` that does not fit in the arrays, with its ``backoff`` and a map from
            n-gram to ``direct``. None if the whole model fits in memory.
    """

    grams: np.ndarray
    direct: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    stored: DataFrame | None = None

    def log_probabilities(
        self, grams_by_order: list[np.ndarray], fetched: MarkovModel | None = None
    ) -> np.ndarray:
        """Return the log-probability of each byte, using the ``fetched`` entries for spilled contexts."""
        probability = 1 / 256
        for grams in grams_by_order:
            # At most one shard contains a given context; the other leaves the probability unchanged.
            for shard in filter(None, (self, fetched)):
                backoff = shard.backoff[_search_sorted(shard.contexts, grams >> 8)]
                probability = (
                    shard.direct[_search_sorted(shard.grams, grams)]
                    + backoff * probability
                )
        return np.log(probability)


@dataclass(frozen=True)
class UrlModel:
    """The two class models and the logistic calibration that maps their log ratio to a probability."""

    order: int
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, address: Column) -> Column:
        """Return the log-likelihood ratio of rejected to accepted, in nats per predicted byte.

        A column expression cannot read spilled contexts, so use :meth:`with_log_ratio` if the model has any.
        """
        if self._stored_sides():
            raise ValueError("part of this model is a stored table; use with_log_ratio")

        def score_batch(addresses: pa.Array) -> pa.Array:
            scores = [
                _log_ratios(self, addresses[chunk], {})
                for chunk in text_chunk_slices(addresses, _BATCH_BYTES)
            ]
            return pa.array(np.concatenate(scores))

        return F.arrow_udf(score_batch, "double")(or_empty(address))

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add the ``log_ratio`` of each row's ``address``. Supports models of any size."""
        if not self._stored_sides():
            return df.withColumn("log_ratio", self.log_ratio(F.col("address")))
        in_memory = replace(
            self,
            accepted=replace(self.accepted, stored=None),
            rejected=replace(self.rejected, stored=None),
        )
        distinct = df.select(or_empty("address").alias("address")).distinct()
        with Workspace(df.sparkSession) as workspace:
            enriched = addresses = workspace.keep(
                distinct.withColumn("content", fingerprint("address"))
            )
            for name, model in self._stored_sides().items():
                enriched = enriched.join(
                    _fetch_stored_grams(addresses, model, self.order).toDF(
                        "content", name
                    ),
                    "content",
                    "left",
                )
            score = partial(
                _score_with_fetched_grams,
                model=in_memory,
                sides=list(self._stored_sides()),
            )
            ratios = enriched.drop("content").mapInArrow(
                score, "address string, log_ratio double"
            )
            ratios = Workspace(df.sparkSession).keep(ratios)
        ratios = broadcast_if_small(ratios, 1 + F.octet_length("address") / 16)
        same_address = or_empty("document.address") == F.col("found.address")
        return annotate(
            df, ratios, same_address, {"log_ratio": F.col("found.log_ratio")}
        )

    def rejection_probability(self, log_ratio: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(0.5 * (self.slope * log_ratio + self.intercept))

    def _stored_sides(self) -> dict[str, MarkovModel]:
        models = {"accepted": self.accepted, "rejected": self.rejected}
        return {
            name: model for name, model in models.items() if model.stored is not None
        }


def train_url_model(
    examples: DataFrame, order: int = 5, max_grams: int = 500_000
) -> UrlModel:
    """Train on all examples, and calibrate on a 20% holdout scored by models trained without it.

    Unlabeled examples are ignored, and duplicates count once per occurrence.

    Args:
        examples: ``address`` and the boolean ``rejected``. Scanned twice.
        order: the maximum context length, in bytes.
        max_grams: how many n-grams per model tasks hold in memory; does not affect scores. The rest are spilled
            for the lifetime of the Spark application.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    examples = examples.where(F.col("rejected").isNotNull())
    examples = examples.select(
        or_empty("address").alias("address"), "rejected", held_out.alias("held_out")
    )
    counts = (
        examples.mapInArrow(
            partial(_count_grams, order=order),
            "gram long, rejected boolean, held_out boolean, n long",
        )
        .groupBy("gram", "rejected")
        .agg(
            F.sum("n").alias("in_all"),
            F.sum(F.when(~F.col("held_out"), F.col("n"))).alias("in_trial"),
        )
    )
    with Workspace(examples.sparkSession) as workspace:
        counts = workspace.keep(counts)
        class_counts = counts.where("NOT rejected"), counts.where("rejected")
        model_store = Workspace(examples.sparkSession)
        trial_model = UrlModel(
            order,
            *(
                _build_smoothed_model(df, "in_trial", max_grams, workspace, workspace)
                for df in class_counts
            ),
        )
        final_model = UrlModel(
            order,
            *(
                _build_smoothed_model(df, "in_all", max_grams, workspace, model_store)
                for df in class_counts
            ),
        )
        scored = trial_model.with_log_ratio(examples.where("held_out"))
        # The per-byte log-probability is bounded, so the number of bins collected is too.
        histogram = (
            scored.groupBy(F.round("log_ratio", 2), "rejected").count().toArrow()
        )
    slope, intercept = _calibrate(*(column.to_numpy() for column in histogram.columns))
    return replace(final_model, slope=slope, intercept=intercept)


def address_grams(
    addresses: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of orders 0 to ``order`` and the address index for each byte and end marker."""
    data, sizes = flatten_text_bytes(addresses)
    row_indices = np.repeat(np.arange(len(sizes)), sizes + 1)
    offsets = np.arange(len(row_indices)) + 7 * row_indices
    padded = np.full(len(row_indices) + 7 * len(sizes), _BEFORE, np.uint8)
    padded[offsets + 7] = np.insert(data, np.cumsum(sizes), _AFTER)
    windows = eight_byte_grams(padded)[offsets].view(np.int64)
    return [
        windows & (marker - 1) | marker
        for marker in (256 ** (length + 1) for length in range(order + 1))
    ], row_indices


def _search_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(keys, queries)
    return np.where(keys[indices] == queries, indices, -1)


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "address", _BATCH_BYTES):
        grams_by_order, row_indices = address_grams(batch["address"], order)
        labels = {
            name: batch[name].take(row_indices) for name in ("rejected", "held_out")
        }
        for grams in grams_by_order:
            groups = pa.table({"gram": grams, **labels}).group_by(
                ["gram", *labels], use_threads=False
            )
            yield from groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n"}
            ).to_batches()


def _build_smoothed_model(
    counts: DataFrame,
    count_col: str,
    max_grams: int,
    workspace: Workspace,
    store: Workspace,
) -> MarkovModel:
    """Build a smoothed model, spilling rarer contexts to ``store``. Even a frequent context has at most 256 rows."""
    context_window = Window.partitionBy("context")
    num_successors = F.count("*").over(context_window)
    entries = workspace.keep(
        counts.where(F.col(count_col) > 0)
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("weight", F.sum(count_col).over(context_window) + num_successors)
        .withColumns(
            {
                "direct": F.col(count_col) / F.col("weight"),
                "backoff": num_successors / F.col("weight"),
            }
        )
        .select("gram", "context", "weight", "direct", "backoff")
    )
    top = most_frequent(entries, "weight", "gram", max_grams + 1).toArrow()
    if len(top) <= max_grams:
        return _build_markov_model(top)
    # A context is entirely in memory or entirely spilled. The last n-gram belongs to the first spilled context.
    cutoff_weight = top["weight"][-1].as_py()
    cutoff_context = top["context"][-1].as_py()
    spilled = (
        entries.where(
            (F.col("weight") < cutoff_weight)
            | (
                (F.col("weight") == cutoff_weight)
                & (F.col("context") >= cutoff_context)
            )
        )
        .groupBy("context", "backoff")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("gram", "direct"))).alias(
                "direct"
            )
        )
    )
    return replace(
        _build_markov_model(top.filter(pc.not_equal(top["context"], cutoff_context))),
        stored=store.keep(spilled),
    )


def _build_markov_model(entries: pa.Table) -> MarkovModel:
    """Deduplicate and sort rows of ``gram``, ``direct`` and ``backoff`` for binary search."""
    grams, direct, backoff = (
        entries[name].to_numpy() for name in ("gram", "direct", "backoff")
    )
    contexts, context_indices = np.unique(grams >> 8, return_index=True)
    grams, gram_indices = np.unique(grams, return_index=True)
    direct = np.append(direct[gram_indices], 0.0)
    backoff = np.append(backoff[context_indices], 1.0)
    sentinel = np.iinfo(np.int64).max
    return MarkovModel(
        np.append(grams, sentinel), direct, np.append(contexts, sentinel), backoff
    )


def _fetch_stored_grams(
    addresses: DataFrame, model: MarkovModel, order: int
) -> DataFrame:
    """Fetch the entries for n-grams with spilled contexts, grouped by address fingerprint (``content``)."""
    find_missing = partial(_grams_to_fetch, contexts=model.contexts, order=order)
    missing = addresses.mapInArrow(
        find_missing, "content struct<high: long, low: long>, gram long"
    )
    direct = F.coalesce(F.try_element_at("direct", "gram"), F.lit(0.0))
    return (
        missing.withColumn("context", F.shiftright("gram", 8))
        .join(broadcast_if_small(model.stored, 1 + F.size("direct")), "context")
        .groupBy("content")
        .agg(F.collect_list(F.struct("gram", direct.alias("direct"), "backoff")))
    )


def _grams_to_fetch(
    batches: Iterator[pa.RecordBatch], contexts: np.ndarray, order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "address", _BATCH_BYTES):
        grams_by_order, row_indices = address_grams(batch["address"], order)
        for grams in grams_by_order:
            missing = pa.table({"owner": row_indices, "gram": grams}).filter(
                _search_sorted(contexts, grams >> 8) < 0
            )
            missing = missing.group_by(["owner", "gram"], use_threads=False).aggregate(
                []
            )
            fingerprints = batch["content"].take(missing["owner"])
            yield from pa.table(
                {"content": fingerprints, "gram": missing["gram"]}
            ).to_batches()


def _score_with_fetched_grams(
    batches: Iterator[pa.RecordBatch], model: UrlModel, sides: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "address", _BATCH_BYTES):
        fetched = {
            name: _build_markov_model(
                pa.Table.from_struct_array(pc.list_flatten(batch[name]))
            )
            for name in sides
        }
        yield pa.record_batch(
            {
                "address": batch["address"],
                "log_ratio": _log_ratios(model, batch["address"], fetched),
            }
        )


def _log_ratios(
    model: UrlModel, addresses: pa.Array, fetched: dict[str, MarkovModel]
) -> np.ndarray:
    grams, row_indices = address_grams(addresses, model.order)
    rejected = model.rejected.log_probabilities(grams, fetched.get("rejected"))
    accepted = model.accepted.log_probabilities(grams, fetched.get("accepted"))
    return np.bincount(row_indices, rejected - accepted) / np.bincount(row_indices)


def _calibrate(
    ratios: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with Newton's method. Both are 0 if there are no examples."""
    num_rejected = counts[rejected].sum()
    num_accepted = counts[~rejected].sum()
    targets = np.where(
        rejected, (num_rejected + 1) / (num_rejected + 2), 1 / (num_accepted + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (counts * (fitted - targets)) + ridge * coefficients
        hessian = inputs.T * (counts * fitted * (1 - fitted)) @ inputs + ridge * np.eye(
            2
        )
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
