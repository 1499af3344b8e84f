"""URL verdicts: host and path rules first, a logistic regression on character n-grams for the rest."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import ascii_lower, materialise

BUCKETS = 4096
GRAM = 4


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, rule.name).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Buckets of the distinct character n-grams of host and path; digits count alike."""
    text = F.concat(F.lit("^"), host, F.regexp_replace(path, "[0-9]+", "0"), F.lit("$$$"))
    starts = F.sequence(F.lit(1), F.length(text) - GRAM + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(GRAM))), F.lit(BUCKETS)).cast("int")))


def fit_urls(labelled: DataFrame, strength: float = 0.002) -> tuple[list[float], float]:
    """Weights and intercept of P(block) from a small table of (url, block 0 or 1)."""
    known = labelled.where("url is not null and block is not null")
    found = materialise(known.select(grams(host_of(F.col("url")), path_of(F.col("url"))).alias("buckets"), F.col("block").cast("double").alias("label")), "labelled")
    dense = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.array_contains("buckets", i).cast("double"))
    rows = found.select(array_to_vector(dense).alias("features"), "label")
    model = LogisticRegression(regParam=strength, standardization=False).fit(rows)
    return model.coefficients.toArray().tolist(), model.intercept


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block each URL.

    Returns page_id, host, path, rule (null where none fits), verdict and
    score (log odds of block). The weights are a constant of the plan, so
    each row is judged where it lies, by SQL functions only. A null URL, or
    one without ``://``, has an empty host and path and is judged by the
    model. Repeated rows are returned as they come.
    """
    weights, intercept = fit_urls(labelled)
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    url = F.coalesce(pages[url_col].cast("string"), F.lit(""))
    parts = pages.select(pages[id_col].alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    score = F.aggregate(grams(F.col("host"), F.col("path")), F.lit(intercept), lambda total, bucket: total + F.get(table, bucket))
    judged = parts.withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules), "score": score})
    by_rule = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.verdict))) if rules else F.create_map().cast("map<string,string>")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule[F.col("rule")], F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
