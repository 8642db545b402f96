"""Tests for each query on the sample tables, checked against a reference implementation or held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rosterline.llm import queries
from tests.llm import test_line_dedup, test_quality_rules, test_repeated_spans
from tests.llm.test_tokenization import packed
from tests.support import assert_matches_sql, rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def records(data_dir):
    return read_columns(f"{data_dir}/documents.parquet", "doc_id", "text")


def read_columns(path, *columns):
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_benchmark_decontamination(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.benchmark_decontamination(spark, data_dir),
        queries.CONTAMINATION_SQL,
        data_dir,
    )


def test_minhash_near_dedup(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.minhash_near_dedup(spark, data_dir),
        queries.NEAR_COPY_GROUPS_SQL,
        data_dir,
    )


def test_suffix_array_dedup(spark, data_dir, records):
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes, _) in zip(
            records, test_repeated_spans.brute_force(records)
        )
    ]
    assert rows(queries.suffix_array_dedup(spark, data_dir)) == Counter(expected)


def test_quality_classifier_is_accurate_on_held_out_labels_without_leakage(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.01/labels.parquet")
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in labels["doc_id"].to_pylist()
    ]
    pq.write_table(
        labels.filter([not is_held_out for is_held_out in held_out_mask]),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.01/documents.parquet")
    scored_by_id = {
        row.doc_id: row
        for row in queries.quality_classifier(
            spark, str(data_root / "sf0.01")
        ).collect()
    }
    assert {
        row.doc_id: row
        for row in queries.quality_classifier(spark, str(tmp_path)).collect()
    } == scored_by_id
    assert [
        scored_by_id[doc_id].held_out for doc_id in labels["doc_id"].to_pylist()
    ] == held_out_mask
    held_out_labels = labels.filter(held_out_mask).to_pylist()
    assert sum(
        scored_by_id[label["doc_id"]].predicted == label["quality"]
        for label in held_out_labels
    ) >= 0.98 * len(held_out_labels)


def test_masked_lm_scoring(spark, data_dir, records):
    scored_df = queries.masked_lm_scoring(spark, data_dir).where(
        "log_likelihood < 0 AND pseudo_perplexity < 1e9"
    )
    expected = Counter((doc_id, len(text.encode().split())) for doc_id, text in records)
    assert rows(scored_df, "doc_id", "n_tokens") == expected


def test_bpe_round_trip(spark, data_dir, records):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    encoded = (
        (
            doc_id,
            text.encode(),
            reference_tokenizer.encode(text, add_special_tokens=False).ids,
        )
        for doc_id, text in records
    )
    assert rows(queries.bpe_round_trip(spark, data_dir)) == Counter(
        (doc_id, len(ids), sha256(packed(ids)).hexdigest(), sha256(text).hexdigest())
        for doc_id, text, ids in encoded
    )


def test_url_filter(spark, data_dir):
    result_df = queries.url_filter(spark, data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result_df, queries.WINNING_RULES_SQL, data_dir)


def test_line_dedup_query(spark, data_dir, records):
    assert rows(queries.line_dedup(spark, data_dir)) == test_line_dedup.brute_force(
        records
    )


def test_quality_rules_query(spark, data_dir, records):
    result_df = queries.quality_rules(spark, data_dir)
    assert rows(result_df, *test_quality_rules.COUNT_COLUMNS) == Counter(
        test_quality_rules.brute_force(records)
    )
    assert result_df.where("kept = base_failed").isEmpty()
