"""URL filtering based on empirical-Bayes host reputation.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. Likewise, the domain shrinks
toward its public suffix, and the suffix toward the whole crawl. The prior dominates for hosts with few labelled
pages, and the observed rate for hosts with many. Pages are pre-aggregated per host before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from featurewatch.functions.columns import column
from featurewatch.llm.beta import beta_quantile
from featurewatch.llm.frames import unique_column_name, lookup_join, materialize
from featurewatch.llm.urls import (
    PUBLIC_SUFFIXES,
    domain_and_suffix,
    normalize_host,
    extract_host,
    extract_path,
)

LEVELS = ("host", "domain", "suffix", "crawl")
# Prior strength is a pseudo-count of pages. The default applies when no node has a sibling.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
# Cap each node's weight (its page count) when estimating prior strength, so one huge host cannot dominate.
MAX_NODE_WEIGHT = 20
# A rate can round to 1, but both shape parameters of a beta distribution must be positive.
MIN_SHAPE = 1e-12


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def fit_reputation(
    pages: DataFrame,
    is_bad: Column,
    url_col: str = "url",
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Estimate the posterior bad-page rate of each host. ``is_bad`` is null for unlabelled pages.

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``, and
    ``bad_rate_low``, the one-sided lower credible bound of the beta posterior at the given confidence. Hosts without
    labels fall back to their prior. Pages are not deduplicated, and URLs without a host are grouped under the empty
    host. If there are no labels at all, every rate is 0.5.

    Pass a previous result as ``earlier`` to fit incrementally. Adding its counts equals refitting with its pages.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    outcomes = pages.select(
        normalize_host(extract_host(column(url_col))).alias("host"),
        is_bad.cast("int").alias("bad"),
    )
    partial_counts = outcomes.selectExpr(
        "host", "int(bad IS NOT NULL) AS n", "coalesce(bad, 0) AS bad"
    )
    if earlier is not None:
        partial_counts = partial_counts.union(
            earlier.select("host", "n_labelled", "n_bad")
        )
    counts = partial_counts.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )
    domain, suffix = domain_and_suffix(col("host"), public_suffixes)
    hosts = _apply_shrinkage(
        materialize(
            counts.withColumns({"domain": domain, "suffix": suffix, "crawl": lit("")})
        ),
        LEVELS,
    )

    beta_params = [
        greatest(rate * col("evidence"), lit(MIN_SHAPE))
        for rate in (col("rate"), 1 - col("rate"))
    ]
    with_bounds = hosts.select(
        "host",
        "domain",
        "suffix",
        "n",
        "bad",
        "rate",
        beta_quantile(*beta_params, 1 - confidence),
    )
    return materialize(
        with_bounds.toDF(
            "host",
            "domain",
            "suffix",
            "n_labelled",
            "n_bad",
            "bad_rate",
            "bad_rate_low",
        )
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    url_col: str = "url",
    id_col: str = "page_id",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``, keeping all rows.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked when its
    host's ``bad_rate_low`` exceeds ``max_bad_rate``. A null URL, or one without ``://``, has an empty host and path.
    Hosts missing from ``reputation`` have null rates and are allowed by default. To score new hosts using their
    domain and suffix priors, first fit on their pages, labelled or not, with ``earlier=reputation``.
    """
    join_key = unique_column_name(pages, "_host_name")
    reputation_col = unique_column_name(pages, "_reputation")
    url = column(url_col)
    lookup = reputation.select(
        col("host").alias(join_key),
        struct("bad_rate", "bad_rate_low").alias(reputation_col),
    )
    parsed = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            join_key: normalize_host(extract_host(url)),
        }
    )
    joined = lookup_join(
        parsed, lookup, join_key, octet_length(join_key) + 32, column(id_col), "left"
    )

    rule = _longest_matching_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col(reputation_col).bad_rate_low > max_bad_rate, "block"
    ).otherwise("allow")
    rates = {name: col(reputation_col)[name] for name in ("bad_rate", "bad_rate_low")}
    verdicts = {
        "rule": rule["rule"],
        "verdict": coalesce(rule["verdict"], reputation_verdict),
    }
    return joined.withColumns(verdicts | rates).drop(join_key, reputation_col)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _apply_shrinkage(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior mean ``rate`` and effective sample size ``evidence`` from the ``n`` and ``bad`` page counts."""
    n, bad = col("n"), col("bad")
    if len(levels) == 1:
        return nodes.withColumns({"rate": (bad + 0.5) / (n + 1), "evidence": n + 1})

    level, parent = levels[:2]
    strength = _prior_strength(nodes, parent)
    # Pages within a node are correlated, so cap its contribution to the parent at about the prior strength.
    discount = (strength + 1) / (strength + n)
    totals = nodes.groupBy(*levels[1:]).agg(
        F.sum(n * discount).alias("n"), F.sum(bad * discount).alias("bad")
    )
    priors = materialize(
        _apply_shrinkage(materialize(totals), levels[1:]).select(
            parent, col("rate").alias("prior")
        )
    )
    joined = lookup_join(nodes, priors, parent, octet_length(parent) + 24, col(level))
    posterior = {
        "rate": (bad + strength * col("prior")) / (n + strength),
        "evidence": n + strength,
    }
    return joined.withColumns(posterior).drop("prior")


def _prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate beta-binomial prior strength by the method of moments: within-node over between-sibling variance."""
    labelled = nodes.filter("n > 0").selectExpr(
        parent, "n", "bad / n AS p", f"least(n, {MAX_NODE_WEIGHT}D) AS w"
    )
    parent_stats = labelled.groupBy(parent).agg(
        expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w)").alias("between"),
        expr("sum(w / n) - sum(w * w / n) / sum(w)").alias("between_freedom"),
        expr("sum(w * p * (1 - p))").alias("within"),
        expr("sum(w - w / n)").alias("within_freedom"),
        expr("sum(w) - sum(w * w) / sum(w)").alias("pages"),
    )
    total = parent_stats.agg(
        *[F.sum(name).alias(name) for name in parent_stats.columns[1:]]
    ).first()
    if (total.pages or 0) < 0.5 or total.within_freedom < 1:
        return DEFAULT_STRENGTH
    within_var = total.within / total.within_freedom
    between_var = (total.between - total.between_freedom * within_var) / total.pages
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 1e-12
        else MAX_STRENGTH
    )
