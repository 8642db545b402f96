"""End-to-end pipeline tests on a synthetic corpus seeded with a test case for each stage."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterline.llm.queries import default_tokenizer, read_table
from rosterline.llm.tokenization import decode_documents
from rosterline.llm.workspace import Workspace
from tests.llm.corpus import make_documents_df
from tests.llm.test_quality_classifier import (
    LABELS_SCHEMA,
    bad_line,
    good_line,
    generate_text,
)
from tests.support import make_df, rows

CLEAN = range(60)
JUNK = range(100, 130)
BLANK = (140, 141)
EXACT_COPY, WITH_FOOTER, REWRAPPED_COPY, LEAK = range(200, 204)


def write_input_tables(spark, data_dir, records, benchmark_items):
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN[10:], *JUNK[5:])]
    corpus_df = make_documents_df(spark, records).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    make_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return the data directory and the expected output texts by doc_id."""
    random = Random(23)
    clean_texts = {
        doc_id: generate_text(random, good_line, 5)
        for doc_id in (*CLEAN, WITH_FOOTER, None)
    }
    clean_texts[3] = generate_text(random, good_line, 3000)
    benchmark_item = generate_text(random, good_line, 2).replace("\n", " ")
    texts = {
        **clean_texts,
        **{doc_id: generate_text(random, bad_line) for doc_id in JUNK},
        **dict(zip(BLANK, (None, ""))),
        EXACT_COPY: clean_texts[0],
        WITH_FOOTER: f"{clean_texts[WITH_FOOTER]}\n{clean_texts[1].splitlines()[0]}.",
        REWRAPPED_COPY: clean_texts[2].replace("\n", " "),
        LEAK: f"{generate_text(random, good_line, 30)} {benchmark_item}",
    }
    return (
        write_input_tables(
            spark,
            tmp_path_factory.mktemp("corpus"),
            [*texts.items(), (4, clean_texts[4])],
            [benchmark_item],
        ),
        clean_texts,
    )


def test_each_stage_removes_only_the_expected_documents(spark, planted):
    data_dir, clean_texts = planted
    docs_df = source_df = read_table(spark, data_dir, "documents")
    with Workspace(spark) as workspace:
        for (_, stage), expected_removed_ids in zip(
            corpus_pipeline.STAGES,
            [{*JUNK, *BLANK}, {EXACT_COPY}, {REWRAPPED_COPY}, {LEAK}],
        ):
            previous_df, docs_df = docs_df, workspace.keep(
                stage(spark, docs_df, data_dir)
            )
            assert docs_df.dtypes == source_df.dtypes
            assert {
                doc_id
                for (doc_id,) in rows(previous_df, "doc_id") - rows(docs_df, "doc_id")
            } == expected_removed_ids
        expected = {
            (doc_id, text, len(text), "own") for doc_id, text in clean_texts.items()
        }
        assert set(rows(docs_df, "doc_id", "text", "n_chars", "score")) == expected


def test_output_decodes_to_clean_texts(spark, planted):
    data_dir, clean_texts = planted
    assert (
        dict(
            decode_documents(
                corpus_pipeline.run(spark, data_dir), default_tokenizer()
            ).collect()
        )
        == clean_texts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
