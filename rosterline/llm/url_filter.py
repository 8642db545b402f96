"""URL filtering with explicit allow/block rules, falling back to a model trained on the rule matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.expressions import ascii_lower, or_empty
from rosterline.llm.url_model import UrlModel, train_url_model
from rosterline.llm.workspace import Workspace, broadcast_if_small

RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UP_TO_END_OF_PATH = "(?s)^.*?://[^?#]*"


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify every row of ``page_id`` and ``url``, including duplicates and rows with a null id.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest matching
    rule applies, and block rules win ties. The model scores everything after ``://``, including query and fragment.
    A URL that is null or has no ``://`` gets an empty host and path, and the model scores whatever text it has.
    If no rule matches any page, there is no training data and all pages are allowed.

    Args:
        rules: ``verdict`` ("allow" or "block"), ``host`` and ``path``. A null path matches every path;
            rules with any other null are ignored.
        model: defaults to a model trained on the pages that match a rule.
        threshold: a URL with no matching rule is blocked if its rejection probability exceeds this value.

    Returns:
        ``page_id``, ``host``, ``path``, the applied ``rule`` or null, the ``verdict``, and the model's
        ``log_ratio`` and ``rejection_probability``.
    """
    spark = pages.sparkSession
    url_suffix = F.regexp_replace(or_empty("url"), _UP_TO_END_OF_PATH, "")
    urls = pages.select(
        "page_id",
        host_of("url").alias("host"),
        path_of("url").alias("path"),
        url_suffix.alias("rest"),
    )
    with Workspace(spark) as workspace:
        matches = workspace.keep(_winning_rules(urls, rules, workspace))
        matches = broadcast_if_small(
            matches, 1 + F.octet_length(F.concat("host", "path")) / 16
        )
        labeled = Workspace(spark).keep(urls.join(matches, ["host", "path"], "left"))
    labeled = labeled.withColumn("address", F.concat("host", "path", "rest"))
    model = model or train_url_model(labeled.select("address", "rejected"))
    probability = model.rejection_probability(F.col("log_ratio"))
    verdict = F.when(
        F.coalesce("rejected", probability > threshold), "block"
    ).otherwise("allow")
    classified = model.with_log_ratio(labeled).withColumns(
        {"verdict": verdict, "rejection_probability": probability}
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "rejection_probability",
    )


def _winning_rules(
    urls: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Select the best rule per host and path, joining on parent domains up to the maximum rule depth."""
    valid_rules = rules.where(
        F.col("verdict").isin("allow", "block") & F.col("host").isNotNull()
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        or_empty("path").alias("prefix"),
        (F.col("verdict") == "block").alias("rejected"),
    )
    valid_rules, metrics = workspace.keep_measured(
        valid_rules, labels=F.max(F.size(F.split("domain", r"\.")))
    )
    depths = F.sequence(F.lit(1), F.lit(metrics.labels or 1))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    rule = F.concat("domain", "prefix")
    return (
        urls.select(
            "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
        )
        .join(broadcast_if_small(valid_rules, 1 + F.octet_length(rule) / 32), "domain")
        .where(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(
            F.max(F.struct(F.length(rule), "rejected", rule.alias("rule"))).alias(
                "winner"
            )
        )
        .select("host", "path", "winner.rule", "winner.rejected")
    )
