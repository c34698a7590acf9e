"""Allow or block URLs: curated rules first, a learned judgement where no rule fits.

The judgement is a logistic regression on hashed character sequences of host and path, trained on
the driver from a small table of labelled URLs. Rules and URL parts are plain column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.linear import fit_logistic, hashed_ngrams

N_FEATURE_BITS = 13
LABELLED_URLS = 2000


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_host(url: str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def features(host: str, path: str) -> np.ndarray:
    counts = (hashed_ngrams(f"^{host}$", range(3, 5), N_FEATURE_BITS, seed=1)
              + hashed_ngrams(f"^{path}$", range(2, 5), N_FEATURE_BITS, seed=2))
    return counts / max(np.sqrt(counts @ counts), 1e-9)


def fit_url_model(labelled: DataFrame, url: str = "url", verdict: str = "verdict",
                  urls_per_verdict: int = LABELLED_URLS) -> np.ndarray:
    """Weights learned from at most ``urls_per_verdict`` distinct URLs labelled allow and as many block.

    The URLs are picked by hash. Without any labelled URL the weights are zero, which allows all.
    """
    urls = labelled.select(F.col(verdict).alias("verdict"), url_host(url).alias("host"),
                           url_path(url).alias("path")).distinct()
    by_hash = F.xxhash64("host", "path")
    parts = [urls.filter(F.col("verdict") == v).orderBy(by_hash, "host", "path").limit(urls_per_verdict).toPandas()
             for v in ("allow", "block")]
    sample = pd.concat(parts)
    if sample.empty:
        return np.zeros((1 << N_FEATURE_BITS) + 1)
    x = np.stack([features(h, p) for h, p in zip(sample.host, sample.path)])
    return fit_logistic(x, (sample.verdict == "allow").to_numpy(float))


def allow_probability(weights: np.ndarray, host: Column, path: Column) -> Column:
    @F.pandas_udf("double")
    def probability(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        margins = np.array([features(h, p) @ weights[:-1] for h, p in zip(hosts, paths)]) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return probability(host, path)


def judge_urls(rows: DataFrame, weights: np.ndarray, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row as the struct ``row`` with ``host, path, rule, verdict, allow_score``.

    A NULL URL or one without ``://`` has an empty host and path, fits no rule and is left to the
    learned judgement. Repeated rows are judged alike.
    """
    parts = rows.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    scored = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"),
                          allow_probability(weights, F.col("host"), F.col("path")).alias("allow_score"))
    learned = F.when(F.col("allow_score") >= 0.5, "allow").otherwise("block")
    return scored.select("row", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "allow_score")
