"""Judge URLs by explicit host rules and by token combinations learned from labels.

A URL is a basket of tokens (host labels, path segments, query keys). Spark's
FP-growth mines the combinations that are frequent among labelled pages; a
combination becomes a blocking rule when enough pages support it and enough of
those are bad. Rules are kept in an inverted index under their rarest token,
so a URL meets only the rules it could satisfy.

Explicit rules come first: each names a host with all its subdomains and the
start of a path, and the longest one that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import lower_ascii, stored
from quarry.sources.tables import read_table

#: Host, start of the path, verdict.
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BAD = "label=bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; numbers in a path count as one token."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    segments = F.transform(F.split(path, "/"),
                           lambda s: F.concat(F.lit("path="), F.regexp_replace(s, "[0-9]+", "0")))
    labels = F.transform(F.split(host, r"\."), lambda s: F.concat(F.lit("host="), s))
    keys = F.transform(F.split(query, "&"),
                       lambda s: F.concat(F.lit("query="), F.substring_index(s, "=", 1)))
    return F.filter(F.array_distinct(F.concat(labels, segments, keys)),
                    lambda t: ~t.endswith("="))


def host_rule(host: Column, path: Column,
              rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text such as ``net/es/``, and its verdict; else nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_pages: int = 20,
               min_confidence: float = 0.6) -> DataFrame:
    """Blocking rules from rows of ``url`` and ``bad`` (boolean): ``antecedent``,
    ``rarest`` (its least frequent token) and ``confidence``.

    A rule needs ``min_pages`` bad pages behind it, and ``min_support`` as a
    share of all labelled pages. Rows with a null label are left out. Without
    labelled rows there are no rules.
    """
    baskets = labelled.where(F.col("bad").isNotNull()).select(F.concat(
        url_tokens(F.col("url")),
        F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>")),
    ).alias("items")).where(F.size("items") > 0)
    support = min(1.0, max(min_support, min_pages / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support,
                     minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
             .select(F.monotonically_increasing_id().alias("rule"), "antecedent", "confidence"))
    counts = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("token"), "freq"))
    rules = stored(labelled.sparkSession, rules, "url-rules")
    rarest = (rules.select("rule", F.explode("antecedent").alias("token")).join(counts, "token")
              .groupBy("rule").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest")))
    return rules.join(rarest, "rule").select("antecedent", "rarest", "confidence")


def urls_matching(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values of ``pages`` that contain every token of some rule."""
    index = stored(pages.sparkSession, rules, "url-rule-index")
    tokens = pages.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    return (tokens.select("url", "tokens", F.explode("tokens").alias("rarest"))
            .join(index, "rarest")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .select("url").distinct())


def judge_urls(pages: DataFrame, labelled: DataFrame, url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = HOST_RULES, **mining) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``labelled`` has ``url`` and ``bad``; ``mining`` goes to ``mine_rules``. A host rule decides where one fits;
    elsewhere a URL is blocked when a mined rule matches it. A null URL is
    allowed. Every row is judged on its own URL, so repeated rows agree. Input
    columns named like the four results are replaced.
    """
    blocked = urls_matching(pages.select(F.col(url_col).alias("url")),
                            mine_rules(labelled, **mining))
    blocked = blocked.select(F.col("url").alias("_blocked_url"))
    host, path = url_parts(F.col(url_col))
    name, verdict = host_rule(host, path, rules)
    learned = F.when(F.col("_blocked_url").isNotNull(), "block").otherwise("allow")
    return (pages.join(blocked, F.col(url_col) == F.col("_blocked_url"), "left")
            .withColumns({"host": host, "path": path, "rule": name,
                          "verdict": F.coalesce(verdict, learned)})
            .drop("_blocked_url"))


def labelled_by_host(pages: DataFrame, url_col: str = "url",
                     rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """Rows of ``url`` and ``bad`` for the pages that a host rule decides."""
    _, verdict = host_rule(*url_parts(F.col(url_col)), rules)
    return pages.select(F.col(url_col).alias("url"), (verdict == "block").alias("bad")).where(
        F.col("bad").isNotNull())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding host rule and verdict of every page.

    The verdicts of the host rules teach which token combinations mark bad
    pages, and these decide about the pages that no host rule covers. Most pages
    under a host rule are bad, so a combination must be bad nine times in ten.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_by_host(pages), min_confidence=0.9).select(
        "page_id", "host", "path", "rule", "verdict")
