"""Exact substring deduplication: remove substrings of a minimum length that also occur in an earlier document.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned by content. The anchor
of a byte window is the minimum hash of its q-grams. Identical windows have the same anchor, and adjacent windows
usually do too, so a run of windows can be shuffled as one short chunk of text.

1. Exclude exact duplicate documents and count the anchors of the remaining texts.
2. Partition chunks by anchor, keeping only anchors found in multiple documents. Other chunks cannot contain a repeat.
3. In each task, sort the chunks' suffixes by bucket-pointer refinement to group identical windows.
4. Salt any anchor with too many chunks for a single sort. Only the first occurrence of a window in each salted
   bucket needs a further check, which is done by an aggregation across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.batches import (
    flatten_text_bytes,
    eight_byte_grams,
    chunk_slices,
    run_starts,
    mix64,
    split_batches,
)
from rosterline.llm.expressions import fingerprint, let, or_empty
from rosterline.llm.suffix_array import flag_repeated_windows
from rosterline.llm.workspace import (
    Workspace,
    annotate,
    broadcast_if_small,
    versioned_texts,
    document_join_condition,
)

# Bytes sorted per batch. Also the upper bound on the average size of a salted bucket.
SORT_BATCH_BYTES = 2**18

_CHUNK_WINDOWS = 64
_BLOCK_WINDOWS = 2**15

_CHUNK_SCHEMA = (
    "bucket long, salted boolean, doc_id long, version long, start int, content binary"
)
_MATCH_SCHEMA = "doc_id long, version long, start int, stop int, undecided binary"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, sort_bytes: int = SORT_BATCH_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Repeats within a document are kept.
    Rows that share an id are processed separately and never compared with each other; rows with a null id are
    left unchanged and cause no removals.

    Args:
        sort_bytes: number of bytes a task sorts per batch. Does not affect the result.

    Returns:
        All input columns, plus ``removed_spans``, the maximal removed spans as byte offsets ``[start, stop)``, and
        ``kept_bytes``, the remaining bytes concatenated. A span boundary may split a multibyte character;
        ``kept_text`` omits these partial characters.
    """
    if not 8 <= min_bytes <= 4096 or not 0 < sort_bytes <= SORT_BATCH_BYTES:
        raise ValueError(
            f"min_bytes must be from 8 to 4096, and sort_bytes from 1 to {SORT_BATCH_BYTES}"
        )
    spark = documents.sparkSession
    texts = versioned_texts(documents).where(F.octet_length("text") >= min_bytes)
    with Workspace(spark) as workspace:
        duplicates = workspace.keep(_exact_duplicate_spans(texts, workspace))
        originals = texts.join(
            broadcast_if_small(duplicates), ["doc_id", "version"], "left_anti"
        )
        chunks = _shared_chunks(
            texts,
            _shared_anchors(originals, min_bytes, sort_bytes, workspace),
            min_bytes,
        )
        spans = Workspace(spark).keep(
            _merge_spans(
                duplicates.unionByName(
                    _find_repeated_spans(chunks, min_bytes, sort_bytes, workspace)
                )
            )
        )
    removed_spans = F.coalesce("found.spans", F.array().cast(_SPANS_TYPE))
    segments = _segments_outside_spans(
        removed_spans, or_empty("document.text").cast("binary")
    )
    columns = {
        "removed_spans": removed_spans,
        "kept_bytes": F.array_join(segments.cast("array<string>"), "").cast("binary"),
        "kept_text": F.array_join(F.transform(segments, _decode_trimmed_utf8), ""),
    }
    return annotate(
        documents,
        broadcast_if_small(spans, F.size("spans")),
        document_join_condition(),
        columns,
    )


def _exact_duplicate_spans(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a full-length span for each exact duplicate of a document with a smaller id."""
    fingerprints = texts.select(
        "doc_id",
        "version",
        fingerprint("text").alias("content"),
        F.octet_length("text").alias("stop"),
    )
    groups = fingerprints.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = fingerprints.join(
        broadcast_if_small(workspace.keep(groups.where("first < last"))), "content"
    ).where("doc_id > first")
    return duplicates.select("doc_id", "version", F.lit(0).alias("start"), "stop")


def _shared_anchors(
    texts: DataFrame, width: int, sort_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the sorted anchors that each document shares with others, along with their salt counts."""
    anchor_lists = texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        partial(_list_anchors, width=width),
        "doc_id long, anchors array<struct<anchor: long, pieces: long>>",
    )
    anchors = anchor_lists.select("doc_id", F.inline("anchors"))
    num_salts = F.ceil(F.sum("pieces") * (_CHUNK_WINDOWS + width) / sort_bytes)
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("documents"), num_salts.alias("salts")
    )
    shared_anchors = workspace.keep(
        anchor_counts.where("documents > 1").drop("documents")
    )
    per_document = anchors.join(broadcast_if_small(shared_anchors), "anchor").groupBy(
        "doc_id"
    )
    return workspace.keep(
        per_document.agg(
            F.sort_array(F.collect_list(F.struct("anchor", "salts"))).alias("shared")
        )
    )


def _shared_chunks(texts: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    candidates = texts.join(anchors, "doc_id").dropDuplicates(["doc_id", "version"])
    candidates = candidates.select(
        "doc_id",
        "version",
        F.col("text").cast("binary"),
        "shared.anchor",
        "shared.salts",
    )
    return candidates.mapInArrow(partial(_extract_chunks, width=width), _CHUNK_SCHEMA)


def _find_repeated_spans(
    chunks: DataFrame, width: int, sort_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping spans covering every window that also occurs in a document with a smaller id."""
    partitioned = chunks.repartition("bucket").sortWithinPartitions("bucket")
    matches = workspace.keep(
        partitioned.mapInArrow(
            partial(_find_repeats_in_chunks, width=width, sort_bytes=sort_bytes),
            _MATCH_SCHEMA,
        )
    )
    undecided = matches.where(F.col("undecided").isNotNull())
    min_doc_ids = workspace.keep(
        undecided.groupBy("undecided").agg(F.min("doc_id").alias("first"))
    )
    cross_bucket_repeats = (
        undecided.join(broadcast_if_small(min_doc_ids), "undecided")
        .where("doc_id > first")
        .drop("first")
    )
    return (
        matches.where(F.col("undecided").isNull())
        .unionByName(cross_bucket_repeats)
        .drop("undecided")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and stops are sorted independently; a gap occurs wherever a start exceeds the previous stop.
    """
    starts, stops = F.col("starts"), F.col("stops")
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(stops, index - 1), F.lit(True)),
    )
    merged_stops = F.filter(
        stops,
        lambda stop, index: F.coalesce(stop < F.get(starts, index + 1), F.lit(True)),
    )
    return (
        spans.groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("stop")).alias("stops"),
        )
        .select(
            "doc_id",
            "version",
            F.arrays_zip(merged_starts, merged_stops).cast(_SPANS_TYPE).alias("spans"),
        )
    )


def _segments_outside_spans(spans: Column, data: Column) -> Column:
    """Return the byte segments before, between and after the spans."""

    def extract_segments(content: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(content, start + 1, stop - start),
        )

    return let(data, extract_segments)


def _decode_trimmed_utf8(stretch: Column) -> Column:
    """Decode a UTF-8 segment, trimming up to three bytes of a partial character from each end."""
    trims = sorted(((head, tail) for head in range(4) for tail in range(4)), key=sum)
    candidates = (
        F.substring(stretch, F.lit(head + 1), F.length(stretch) - head - tail)
        for head, tail in trims
    )
    return F.coalesce(
        *(F.try_validate_utf8(candidate.cast("string")) for candidate in candidates)
    )


def _chunk_text(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a text into chunks and return the anchor and start offset of each."""
    gram_size = max(8, width // 2 + 1)
    anchors, starts = [], []
    for block_start in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
        gram_hashes = mix64(
            eight_byte_grams(
                data[block_start : block_start + _BLOCK_WINDOWS + width - 1]
            )
        )
        num_grams = len(gram_hashes) - gram_size + 1
        min_hashes = gram_hashes[gram_size - 8 :][:num_grams]
        for offset in range(0, gram_size - 8, 8):
            min_hashes = (
                min_hashes * np.uint64(0x100000001B3) + gram_hashes[offset:][:num_grams]
            )
        covered = gram_size
        while covered < width:
            step = min(covered - gram_size + 1, width - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_chunk_start = run_starts(min_hashes)
        grid = np.arange(0, len(min_hashes), _CHUNK_WINDOWS // 2)
        is_chunk_start[grid] |= ~np.logical_or.reduceat(is_chunk_start, grid)
        anchors.append(min_hashes[is_chunk_start].view(np.int64))
        starts.append(block_start + np.flatnonzero(is_chunk_start))
    return np.concatenate(anchors), np.concatenate(starts)


def _list_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, lengths = flatten_text_bytes(batch["text"])
        texts = np.split(data, np.cumsum(lengths[:-1]))
        anchors, counts = zip(
            *(
                np.unique(_chunk_text(text, width)[0], return_counts=True)
                for text in texts
            )
        )
        entries = pa.StructArray.from_arrays(
            [np.concatenate(anchors), np.concatenate(counts)], ["anchor", "pieces"]
        )
        anchor_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, anchors)]), entries
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "anchors": anchor_lists})


def _extract_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=2**18):
        data, lengths = flatten_text_bytes(batch["text"])
        text_offsets = np.cumsum(lengths) - lengths
        shared_chunks = []
        for row, text in enumerate(np.split(data, text_offsets[1:])):
            shared_anchors, salt_counts = (
                batch[name][row].values.to_numpy() for name in ("anchor", "salts")
            )
            anchors, starts = _chunk_text(text, width)
            stops = np.append(starts[1:] + width - 1, len(text))
            anchor_idx = np.searchsorted(shared_anchors, anchors) % len(shared_anchors)
            chunks = np.stack(
                [
                    np.full_like(starts, row),
                    anchors,
                    salt_counts[anchor_idx],
                    starts,
                    stops - starts,
                ]
            )
            shared_chunks.append(chunks[:, shared_anchors[anchor_idx] == anchors])
        shared_chunks = np.concatenate(shared_chunks, axis=1)
        for batch_slice in chunk_slices(shared_chunks[-1], SORT_BATCH_BYTES):
            rows, anchors, salt_counts, starts, sizes = shared_chunks[:, batch_slice]
            doc_ids = batch["doc_id"].to_numpy()[rows]
            versions = batch["version"].to_numpy()[rows]
            salt = mix64(
                (versions + (doc_ids << 32) + starts).view(np.uint64)
            ) % salt_counts.view(np.uint64)
            yield pa.record_batch(
                {
                    "bucket": anchors + salt.view(np.int64),
                    "salted": salt_counts > 1,
                    "doc_id": doc_ids,
                    "version": versions,
                    "start": starts.astype(np.int32),
                    "content": _slice_bytes(data, text_offsets[rows] + starts, sizes),
                }
            )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes))
    content = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by bucket into batches of about ``target_bytes`` without splitting a bucket."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_starts(chunks["bucket"].to_numpy())), len(chunks)
        )
        sizes = np.add.reduceat(flatten_text_bytes(chunks["content"])[1], bounds[:-1])
        groups = [
            chunks[bounds[buckets.start] : bounds[buckets.stop]]
            for buckets in chunk_slices(sizes, target_bytes)
        ]
        yield from groups[:-1]
        pending = groups[-1:]
    yield from pending


def _find_repeats_in_chunks(
    batches: Iterator[pa.RecordBatch], width: int, sort_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, deduplicating chunks before the suffix sort.

    Among identical chunks, only those with the smallest document id need sorting; the rest are repeats in full.
    """
    for chunks in _rebatch_by_bucket(batches, sort_bytes):
        content_ids = chunks["content"].dictionary_encode().indices.to_numpy()
        doc_ids = chunks["doc_id"].to_numpy()
        min_doc_ids = np.full(len(chunks), doc_ids.max())
        np.minimum.at(min_doc_ids, content_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[content_ids]
        yield _to_document_spans(
            chunks,
            np.flatnonzero(is_duplicate),
            0,
            flatten_text_bytes(chunks["content"])[1][is_duplicate],
        )
        yield from _repeated_windows(chunks.filter(~is_duplicate), width)


def _repeated_windows(chunks: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, then the windows to check across salted buckets, along with their bytes."""
    data, sizes = flatten_text_bytes(chunks["content"])
    chunk_idx = np.repeat(np.arange(len(chunks)), sizes)
    offset = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[chunk_idx]
    is_full_window = offset + width <= sizes[chunk_idx]
    is_repeated = flag_repeated_windows(
        data, is_full_window, chunks["doc_id"].to_numpy()[chunk_idx], width
    )
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    yield _to_document_spans(
        chunks, chunk_idx[starts], offset[starts], offset[stops - 1] + width
    )
    undecided = np.flatnonzero(
        is_full_window
        & ~is_repeated
        & chunks["salted"].to_numpy(zero_copy_only=False)[chunk_idx]
    )
    windows = _slice_bytes(data, undecided, np.full(len(undecided), width))
    yield _to_document_spans(
        chunks,
        chunk_idx[undecided],
        offset[undecided],
        offset[undecided] + width,
        windows,
    )


def _to_document_spans(
    chunks: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray | int,
    stops: np.ndarray,
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    """Convert spans in the selected chunks from chunk-relative to document-relative offsets."""
    chunk_offsets = chunks["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(rows),
            "version": chunks["version"].take(rows),
            "start": (chunk_offsets + starts).astype(np.int32),
            "stop": (chunk_offsets + stops).astype(np.int32),
            "undecided": (
                pa.nulls(len(rows), pa.binary()) if undecided is None else undecided
            ),
        }
    )
