"""Near-duplicate detection: MinHash LSH finds candidate pairs, odd sketches filter them, exact Jaccard verifies them.

Only connected components are needed, so connected pairs are skipped and no bucket is expanded into all its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's most central member, which links true duplicates in linear time.
3. A bucket that still spans several components may hold many false positives, e.g. from shared boilerplate. Its
   members are rebucketed by their rarest shingles, which loses no matches, and then compared across components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.batches import configure_arrow_batch_size, split_batches
from rosterline.llm.components import connected_components
from rosterline.llm.expressions import or_empty
from rosterline.llm.odd_sketch import (
    ShingleSimilarity,
    band_keys,
    min_hashes,
    odd_sketches,
)
from rosterline.llm.workspace import Workspace, broadcast_if_small

_SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, bands array<long>, sketch array<long>"


def group_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Link near-duplicate documents and label each with the smallest id in its connected component.

    There are no false positives. A pair exactly at the threshold is missed about once in a million, and more similar
    pairs far less often. Texts with no words are never linked. Rows with the same id are all returned, but form a
    single node with their combined edges. Rows with a null id have no component and are kept.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest id).
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    texts = documents.select(
        F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    with Workspace(spark) as workspace:
        sketches = workspace.keep(
            texts.mapInArrow(partial(_sketch, similarity=similarity), _SKETCH_SCHEMA)
        )
        eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        id_ranges = eligible.groupBy("content").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        eligible = eligible.join(
            broadcast_if_small(workspace.keep(id_ranges.where("first < last"))),
            "content",
            "left",
        )
        representatives = eligible.where("first IS NULL OR doc_id = first")
        edges = _Linker(representatives, texts, similarity, workspace).links()
        components = connected_components(
            edges.union(eligible.where("doc_id > first").select("doc_id", "first")),
            workspace,
        )
        labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
        result = labelled.withColumnRenamed("component", "component_id")
        return Workspace(spark).keep(
            result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their input columns."""
    duplicates = (
        group_near_duplicates(documents, similarity).where("NOT kept").select("doc_id")
    )
    return documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


class _Linker:
    """Finds enough edges to connect all near-duplicates among documents with distinct shingle sets."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: ShingleSimilarity,
        workspace: Workspace,
    ) -> None:
        self._similarity = similarity
        self._work = workspace
        postings = sketches.select("doc_id", F.explode("bands").alias("bucket"))
        buckets = workspace.keep(
            postings.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        )
        self._members = workspace.keep(
            postings.join(broadcast_if_small(buckets), "bucket")
        )
        centrality = self._members.groupBy("doc_id").agg(
            F.sum("size").alias("centrality")
        )
        self._centrality = broadcast_if_small(workspace.keep(centrality))
        self._texts = workspace.keep(
            texts.join(self._centrality, "doc_id", "left_semi").distinct()
        )
        candidate_sketches = sketches.select("doc_id", "sketch").join(
            self._centrality, "doc_id", "left_semi"
        )
        self._sketches = broadcast_if_small(
            workspace.keep(candidate_sketches.distinct()), F.size("sketch") / 4
        )

    def links(self) -> DataFrame:
        components = connected_components(
            self._confirmed(self._pairs_with_centres()), self._work
        )
        # Buckets of size two are fully covered by the comparison above.
        members = self._in_mixed_buckets(
            _with_component(self._members.where("size > 2"), components)
        )
        candidates = self._work.keep(members.select("doc_id", "component").distinct())
        if candidates.isEmpty():
            return components
        members = self._in_mixed_buckets(self._by_rare_shingles(candidates))
        return components.union(self._confirmed(self._pairs_across_groups(members)))

    def _pairs_with_centres(self) -> DataFrame:
        rank = F.struct((-F.col("centrality")).alias("rank"), "doc_id")
        centres = self._members.join(self._centrality, "doc_id").groupBy("bucket")
        centres = self._work.keep(centres.agg(F.min(rank)["doc_id"].alias("other")))
        pairs = self._members.join(broadcast_if_small(centres), "bucket").where(
            "doc_id != other"
        )
        pairs = pairs.select("doc_id", "other").distinct()
        sketch_pairs = pairs.join(self._sketches, "doc_id").join(
            self._sketches.toDF("other", "other_sketch"), "other"
        )
        return sketch_pairs.where(
            self._similarity.may_be_alike(F.col("sketch"), F.col("other_sketch"))
        )

    def _in_mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, flagging those ``outside`` the bucket's largest component."""
        by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
        stats = by_bucket.agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("groups"),
        )
        joined = members.join(
            broadcast_if_small(self._work.keep(stats.where("groups > 1"))), "bucket"
        )
        return joined.select(
            *members.columns,
            (F.col("component") != F.col("largest.component")).alias("outside"),
        )

    def _by_rare_shingles(self, candidates: DataFrame) -> DataFrame:
        """Rebucket candidates by shingle, using prefix and positional filtering (Xiao et al., 2008).

        Near-duplicates in different components always share the bucket of their rarest shared shingle. Their other
        shared shingles are more frequent, so a document's number of more frequent shingles gives an upper bound,
        ``reach``, on the ``size`` of the documents it can match in that bucket.
        """
        hashes = _shingle_hashes(F.col("text"), self._similarity).alias("hashes")
        doc_hashes = self._work.keep(
            self._texts.join(candidates, "doc_id").select("doc_id", "component", hashes)
        )
        doc_hashes = doc_hashes.withColumns(
            {"version": F.xxhash64("hashes"), "size": F.size("hashes")}
        )
        shingles = doc_hashes.withColumn("bucket", F.explode("hashes")).drop("hashes")
        shingle_stats = shingles.groupBy("bucket").agg(
            F.count("*").alias("uses"),
            F.min("size").alias("smallest"),
            (F.min("component") < F.max("component")).alias("across_groups"),
        )
        shared_shingles = broadcast_if_small(
            self._work.keep(shingle_stats.where("across_groups"))
        )
        overlap = F.row_number().over(
            Window.partitionBy("doc_id", "version").orderBy(F.desc("uses"), "bucket")
        )
        percent = self._similarity.percent
        max_match_size = F.floor(
            overlap.cast("long") * (100 + percent) / percent
        ) - F.col("size")
        members = shingles.join(shared_shingles, "bucket").withColumns(
            {"overlap": overlap, "reach": max_match_size}
        )
        eligible = members.where("reach >= greatest(smallest, overlap)")
        return self._work.keep(
            eligible.select("bucket", "doc_id", "component", "size", "reach")
        )

    def _pairs_across_groups(self, members: DataFrame) -> DataFrame:
        members = members.join(self._sketches, "doc_id")
        return (
            members.where("outside")
            .alias("one")
            .join(members.alias("two"), "bucket")
            .where("one.size <= two.reach AND two.size <= one.reach")
            .where(
                "one.component != two.component AND (NOT two.outside OR one.doc_id < two.doc_id)"
            )
            .where(
                self._similarity.may_be_alike(F.col("one.sketch"), F.col("two.sketch"))
            )
            .select("two.doc_id", F.col("one.doc_id").alias("other"))
            .distinct()
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.select("doc_id", "other").join(self._texts, "doc_id")
        text_pairs = text_pairs.join(self._texts.toDF("other", "other_text"), "other")
        return text_pairs.mapInArrow(
            partial(_verify_pairs, similarity=self._similarity),
            "doc_id long, other long",
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
    )
    return joined.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component")
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    band_rows = similarity.band_rows
    for batch in split_batches(batches, limit=2**18):
        shingle_sets = [similarity.hashes(text) for text in batch["text"].to_pylist()]
        signatures = np.stack([min_hashes(hashes) for hashes in shingle_sets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "content": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "bands": to_list_array(band_keys(signatures, band_rows)),
                "sketch": to_list_array(odd_sketches(signatures)),
            }
        )


def _shingle_hashes(text: Column, similarity: ShingleSimilarity) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.hashes(value.as_py()).view(np.int64) for value in texts],
            pa.list_(pa.int64()),
        )

    return F.arrow_udf(hash_shingles, "array<long>")(text)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    # Pairs mostly arrive grouped by their second document, so a small cache is enough.
    get_shingles = lru_cache(maxsize=2)(similarity.shingles)
    for batch in batches:
        pairs = zip(batch["text"], batch["other_text"])
        is_match = [
            similarity.alike(get_shingles(left.as_py()), get_shingles(right.as_py()))
            for left, right in pairs
        ]
        yield batch.select(["doc_id", "other"]).filter(pa.array(is_match, pa.bool_()))
