"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. Results are materialized, so losing an executor costs only part
of one stage and no stage is computed twice. Quality labels and the benchmark are read from the data directory.

Null and blank texts are dropped in the first stage; later stages would pass them through, and they encode to no
tokens. Texts are evaluated without truncation. Rows with the same id and text are kept or dropped together, and rows
with a null id are never treated as duplicates. Deduplication keeps the smallest id. All other columns are passed
through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.decontamination import flag_contaminated
from rosterline.llm.expressions import has_word
from rosterline.llm.line_dedup import remove_repeated_lines
from rosterline.llm.near_duplicates import drop_near_duplicates
from rosterline.llm.quality_classifier import score_quality, train_line_crf
from rosterline.llm.queries import default_tokenizer, read_table
from rosterline.llm.tokenization import encode_documents
from rosterline.llm.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is mostly in low-quality lines or contains no words."""
    model = train_line_crf(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(_packed(docs), model).where("score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left with no words as a result, and update ``n_chars``."""
    changed = F.col("n_exact_repeats") + F.col("n_near_repeats") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned = remove_repeated_lines(_packed(docs)).where(~changed | has_word("text"))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = flag_contaminated(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return flagged.where("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded text's SHA-256."""
    encoded = encode_documents(docs, default_tokenizer(), round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, releasing each stage's input once its output is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES:
            workspace = Workspace(spark)
            docs = workspace.keep(stage(spark, docs, sf_dir))
            cleanup_stack.close()
            cleanup_stack.enter_context(workspace)
        cleanup_stack.pop_all()
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest all columns in a ``row`` struct to avoid name collisions with operator output."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
