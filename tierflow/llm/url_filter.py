"""URL filtering by rules, and by a tree of path templates where no rule speaks.

Each host has a tree of path segments. Segments that vary freely (numbers, or values that
hardly recur) become the wildcard ``*``; sibling branches whose labelled shares do not
differ significantly are merged, and branches without labels join them where several
labelled ones tell what to expect. A template is rejected when its smoothed share of blocked
labels is high enough. Everything is counted and joined by Spark, level by level.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.scratch import Scratch

WILDCARD = "*"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    ``rules`` are pairs such as ``("block", "example.com/en/")``: a host, which stands for
    its subdomains too, and the opening of a path.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    *,
    fresh_share: float = 0.5,
    similar: float = 1.96,
    smoothing: float = 2.0,
    reject: float = 0.6,
) -> DataFrame:
    """Every row of ``pages`` with ``host, path, rule, verdict, template, blocked_share``.

    URLs that a rule fits get its verdict and serve as labels. The others are blocked if
    their template's share of blocked labels is at least ``reject``, after ``smoothing``
    allowed labels are added: a template with few or no labels is allowed. A segment is a wildcard if it is a number or if
    its place holds four different values or more and more than ``fresh_share`` of its
    URLs have a value of their own. Siblings are merged if their shares, smoothed towards that
    of all siblings, differ from it by at most ``similar`` standard errors. So branches without
    labels join the merged ones, but stay by themselves if fewer than two siblings have
    labels. Paths count in full, however deep. Columns of ``pages`` that have
    one of the new names are replaced.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.withColumn("host", host).withColumn("path", path)
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    rows = rows.withColumn("rule", rule).withColumn("_label", verdict)
    blocked = F.count(F.when(F.col("_label") == "block", 1))
    urls = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("_label").alias("labels"), blocked.alias("bad"))
    parts = F.filter(F.split("path", "/"), lambda x: x != "")

    scratch = Scratch(pages.sparkSession, "urls")
    open_urls, level = scratch.store(urls.withColumn("parts", parts).withColumn("template", F.lit(""))), 0
    ended = open_urls.limit(0)
    while not open_urls.isEmpty():
        segment = F.coalesce(F.get("parts", F.lit(level)), F.lit(""))
        open_urls = open_urls.withColumn("_segment", F.when(segment.rlike("^[0-9]+$"), WILDCARD).otherwise(segment))
        own = open_urls.groupBy("host", "template", "_segment").agg(*[F.sum(c).alias(c) for c in ("n", "labels", "bad")])
        place = own.groupBy("host", "template").agg(
            F.count("*").alias("values"), F.sum("n").alias("all"), F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"),
            F.count(F.when(F.col("labels") > 0, 1)).alias("informed"),
        )
        share = F.try_divide("all_bad", "all_labels")
        weight = F.col("labels") + smoothing
        error = F.sqrt(share * (1 - share) / weight)
        near = F.abs((F.col("bad") + smoothing * share) / weight - share) <= similar * error + 1e-9
        free = (F.col("values") >= 4) & (F.col("values") > fresh_share * F.col("all"))
        alike = (F.col("_segment") != "") & ((F.col("labels") > 0) | (F.col("informed") > 1)) & near
        branch = F.when(free | F.coalesce(alike, F.lit(False)), WILDCARD).otherwise(F.col("_segment"))
        branches = own.join(place, ["host", "template"]).select("host", "template", "_segment", branch.alias("_branch"))
        template = F.when(F.col("_segment") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "_branch"))
        grown = scratch.store(open_urls.join(branches, ["host", "template", "_segment"]).withColumn("template", template).drop("_segment", "_branch"))
        ended = ended.unionByName(grown.where(F.size("parts") <= level))
        open_urls, level = grown.where(F.size("parts") > level), level + 1

    purity = ended.groupBy("host", "template").agg((F.sum("bad") / (F.sum("labels") + smoothing)).alias("blocked_share"))
    judged = F.when(F.col("blocked_share") >= reject, "block").otherwise("allow")
    new = ("host", "path", "rule", "verdict", "template", "blocked_share")
    found = ended.select("host", "path", "template").join(purity, ["host", "template"])
    return (
        rows.drop("template", "blocked_share")
        .join(found, ["host", "path"])
        .withColumn("verdict", F.coalesce("_label", judged))
        .select(*[c for c in pages.columns if c not in new], *new)
    )
