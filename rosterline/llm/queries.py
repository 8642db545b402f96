"""End-to-end queries that run each corpus operator with default settings on a directory of input tables."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.decontamination import flag_contaminated
from rosterline.llm.expressions import or_empty
from rosterline.llm.line_dedup import remove_repeated_lines
from rosterline.llm.masked_lm import score_pseudo_likelihood, train_masked_lm
from rosterline.llm.near_duplicates import group_near_duplicates
from rosterline.llm.quality_classifier import score_quality, train_line_crf
from rosterline.llm.quality_rules import apply_quality_rules
from rosterline.llm.repeated_spans import remove_repeated_spans
from rosterline.llm.tokenization import ByteBpeTokenizer, encode_documents
from rosterline.llm.url_filter import RULES_SCHEMA, classify_urls

# URL filter rules for the sample pages, as (verdict, domain, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpeTokenizer:
    """Load the 50,257-token byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpeTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _shingle_sets_sql(table: str, key_col: str, words_expr: str) -> str:
    return f"""
    SELECT {key_col}, list_sort(list_distinct(list_transform(
        range(if(len(words) > 0, greatest(len(words) - 4, 1), 0)),
        lambda start: array_to_string(words[start + 1:start + 5], ' ')))) AS shingles
    FROM (SELECT {key_col}, {words_expr} AS words FROM {table})"""


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


_LETTER_RUNS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+')"

CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT min(item_id) AS item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM ({_shingle_sets_sql("benchmark", "item_id", _LETTER_RUNS)}) GROUP BY shingles),
held AS (
    SELECT doc_id, unnest(shingles) AS shingle FROM ({_shingle_sets_sql("documents", "doc_id", _LETTER_RUNS)})
    UNION
    SELECT doc_id, shingle FROM (SELECT doc_id, array_to_string({_LETTER_RUNS}, ' ') AS spaced FROM documents)
    JOIN (SELECT shingle FROM items WHERE len(string_split(shingle, ' ')) < 5)
    ON contains(' ' || spaced || ' ', ' ' || shingle || ' ')),
leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment FROM held JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING containment >= 0.75)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id, max(containment) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier document; return removal counts and a hash of the remainder."""
    n_bytes = F.octet_length(or_empty("text")).cast("long")
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document, holding out a third of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents")
    model = train_line_crf(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def masked_lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(documents, train_masked_lm(documents))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )


WINNING_RULES_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
sites AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM sites LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document passes the quality rules and has a trusted host, using ``source`` as the host."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), F.col("source")
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


_LOWERED_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x20\x09-\x0D]+')"

NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE sets AS ({_shingle_sets_sql("documents", "doc_id", _LOWERED_WORDS)}),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, one) AS (SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
