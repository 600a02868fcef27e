"""URL filtering by pattern rules that are looked up by their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import read_pages

# Host and path of each rule, with its verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = r"[./]"


def url_host(url: str | Column) -> Column:
    """Lower-case host: what stands between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    col = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.locate("://", col)
    return F.when(at > 0, F.substring(col, at + 3, F.length(col))).otherwise(F.lit(""))


def host_path_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as patterns over ``host + path``: ``rule``, ``verdict``, ``pattern``, ``tokens``.

    A rule fits its host and all subdomains, with any path that starts with its own. Its tokens
    are the parts between dots and slashes that a fitting URL must hold whole, which leaves out
    the end of a path that does not close with a slash.
    """
    rows = [
        (
            host + path,
            verdict,
            rf"^([^/]*\.)?{re.escape(host)}" + (re.escape(path) if path else "(/|$)"),
            host.split(".") + [t for t in re.split(TOKEN_BREAK, path)[:-1] if t],
        )
        for host, path, verdict in rules
    ]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for each distinct URL.

    Each rule is filed under that of its tokens which the fewest URLs hold. The tokens of a URL
    fetch the rules filed under them, and only those run their pattern. Returns ``url`` (null
    becomes empty), ``host``, ``path``, ``rule`` (null when none fits) and ``verdict``.
    Rules of equal length are told apart by their text.
    """
    urls = (
        pages.select(F.coalesce(F.col(url_col), F.lit("")).alias("url"))
        .distinct()
        .select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    )
    tokens = urls.select(
        "url", F.concat("host", "path").alias("_target"), F.explode(F.array_distinct(F.split(F.concat("host", "path"), TOKEN_BREAK))).alias("token")
    )
    rule_tokens = rules.select("rule", F.explode(F.array_distinct("tokens")).alias("token"))
    seen = tokens.join(rule_tokens.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("_seen"))
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("_seen", F.lit(0)), "token")
    filed = (
        rule_tokens.join(seen, "token", "left")
        .withColumn("_rank", F.row_number().over(rarest))
        .where("_rank = 1")
        .select("rule", "token")
        .join(rules.drop("tokens"), "rule")
    )
    fitting = tokens.join(filed, "token").where(F.expr("_target rlike pattern"))
    longest = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("_best")
    judged = fitting.groupBy("url").agg(longest)
    return urls.join(judged, "url", "left").select(
        "url", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page; pages no rule fits are allowed."""
    pages = read_pages(spark, root).select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    verdicts = judge_urls(pages, host_path_rules(spark, SITE_RULES))
    return pages.join(verdicts, "url").select("page_id", "host", "path", "rule", "verdict")


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), split AS (
  SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*', 0)) AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts
), rules(rule_host, rule_path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), fits AS (
  SELECT page_id, rule_host || rule_path AS rule, verdict,
         row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC, rule_host || rule_path DESC) AS n
  FROM split JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT split.page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM split LEFT JOIN fits ON split.page_id = fits.page_id AND n = 1
"""
