"""Rule-based quality filtering at document and host level, using only native Spark expressions.

If most of a host's pages fail the rules, the rest are rarely worth keeping. Failure rates from small samples are
unreliable, however, so each host's rate is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.expressions import has_word, let, or_empty, word_ngrams, words_of
from rosterline.llm.workspace import Workspace, broadcast_if_small

SYMBOL = "[#*$%&|<>]"

# Bounds on the prior's effective sample size. The maximum applies when sampling noise explains all host variance.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host.

    Attributes:
        max_repeat_percent: the maximum percentage of words covered by repeated n-grams of ``window_words`` words.
        max_host_failure_rate: the smoothed document failure rate above which a host is rejected.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5


def compute_text_stats(text: Column, window_words: int = 8) -> Column:
    """Return a struct of counts over the whole text, all 0 if it is null. Words are split on ASCII whitespace.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in repeated n-grams, including the first occurrence).
    """
    text = or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: has_word(line))

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _repeated_words(words, window_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return let(words_of(text), build_stats)


def apply_quality_rules(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the document and host rules for every row. Texts are read once and never shuffled.

    Duplicate rows are counted each time, and ids do not affect the result. Rows with a null host are checked
    against the document rules only.

    Args:
        host: an expression for each document's host, such as a source column or ``url_filter.host_of("url")``.

    Returns:
        ``doc_id``, the counts from :func:`compute_text_stats`, ``base_failed`` (the text fails a rule), ``kept``
        (both the text and its host pass), ``host``, the smoothed ``host_failure_rate`` and ``host_rejected``.
    """
    text_stats = F.inline_outer(
        F.array(compute_text_stats(F.col("text"), rules.window_words))
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    workspace = Workspace(documents.sparkSession)
    doc_stats = documents.select(
        "doc_id", host.cast("string").alias("host"), text_stats
    )
    doc_stats = workspace.keep(
        doc_stats.withColumn("base_failed", too_short | too_repetitive)
    )
    hosts = doc_stats.where(F.col("host").isNotNull()).groupBy("host")
    hosts = workspace.keep(
        hosts.agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    failure_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    host_rejected = F.coalesce(failure_rate > rules.max_host_failure_rate, F.lit(False))
    return doc_stats.join(
        broadcast_if_small(hosts, 1 + F.octet_length("host") / 32), "host", "left"
    ).select(
        *doc_stats.drop("host").columns,
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
        "host",
        failure_rate.alias("host_failure_rate"),
        host_rejected.alias("host_rejected"),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host ``failures`` and ``documents`` counts by the method of moments.

    Hosts are weighted equally so that one very large host does not dominate the prior. The expected sampling
    variance is subtracted first.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, strength = _PRIOR_STRENGTHS
    if mean is None:
        return min_strength / 2, min_strength / 2
    if 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(
        items, lambda all_items: F.size(all_items) - F.size(F.array_distinct(all_items))
    )


def _repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams: sort to find duplicates, then sum their non-overlapping spans."""

    def find_repeat_starts(entries: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(entries, i - 1)["window"], F.get(entries, i + 1)["window"]
            )

        return F.sort_array(F.filter(entries, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        spans = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width))
        )
        return F.aggregate(spans, F.lit(0), lambda acc, span: acc + span)

    ngrams = F.transform(
        word_ngrams(words, width),
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    all_distinct = _count_duplicates(word_ngrams(words, width, F.xxhash64)) == 0
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)
    )
