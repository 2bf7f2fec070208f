"""Judge urls by host rules and by path templates learned per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import stored

# (host, path, verdict): fits the host, all its subdomains, and every path that starts so.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, depth: int = 4, least_share: float = 0.02, least_count: int = 5,
                   apart: float = 2.0) -> DataFrame:
    """Add ``template`` to rows of distinct ``host`` and ``path`` with counts ``n``, ``known`` and ``bad``.

    The tree of a host is generalised level by level. Segments that hold a digit become ``#``. Words
    merge only with siblings labelled alike: into ``?`` if none of their pages is labelled, into
    ``*`` if all are. A word whose pages are labelled in part keeps its name, so labels of one word
    never judge the pages of another. So does a word with ``least_count`` pages and ``least_share``
    of its parent's, if only it or only its siblings have labels, or if its share of bad pages lies
    more than ``apart`` standard errors from theirs. This goes on for ``depth`` levels, and then until
    no template with deeper segments holds both labelled and other pages; what is left below is one
    ``**``. Only counts per segment are gathered, so a host of any size is split over many tasks.
    """
    rows = paths.withColumn("template", F.lit("")).withColumn("segments", F.split(F.ltrim(F.col("path"), F.lit("/")), "/"))
    level = 0
    while level < depth or not (rows.filter(F.size("segments") > level).groupBy("host", "template")
                                .agg(*(F.sum(c).alias(c) for c in ("n", "known"))).filter("known > 0 and known < n").isEmpty()):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        each = rows.filter("segment is not null").groupBy("host", "template", "segment").agg(
            *(F.sum(c).cast("double").alias(c) for c in ("n", "known", "bad")))
        every = each.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "known", "bad")))
        rest_known, rest_bad = F.col("all_known") - F.col("known"), F.col("all_bad") - F.col("bad")
        pooled = F.try_divide(F.col("all_bad"), F.col("all_known"))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("known")) + F.try_divide(F.lit(1.0), rest_known)))
        gap = F.abs(F.try_divide(F.col("bad"), F.col("known")) - F.try_divide(rest_bad, rest_known))
        differs = F.when((F.col("known") > 0) & (rest_known > 0), gap > apart * error).otherwise((F.col("known") > 0) != (rest_known > 0))
        frequent = (F.col("n") >= least_count) & (F.col("n") >= least_share * F.col("all_n"))
        in_part = (F.col("known") > 0) & (F.col("known") < F.col("n"))
        name = (F.when(F.col("segment").rlike("[0-9]"), "#").when(in_part | (frequent & differs), F.col("segment"))
                .when(F.col("known") > 0, "*").otherwise("?"))
        names = each.join(every, ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), "name"))
        rows = stored(rows.join(names, ["host", "template", "segment"], "left")
                      .withColumn("template", F.concat("template", step)).drop("name", "segment"))
        level += 1
    deeper = F.when(F.size("segments") > level, "/**").otherwise("")
    return rows.withColumn("template", F.concat("template", deeper)).drop("segments")


def judge_urls(pages: DataFrame, keep: list[str], url: str = "url", rules=RULES, reject_from: float = 0.8,
               prior: float = 0.5, prior_weight: float = 2.0) -> DataFrame:
    """The ``keep`` columns with ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    Pages that a rule decides keep its verdict and serve as labels. Every template's share of
    blocked pages is smoothed towards ``prior`` as if it had ``prior_weight`` pages more; templates
    at ``reject_from`` or above are blocked, all others allowed. So a template without labelled
    pages is allowed. A null url, or one without ``://``, has an empty host and path and is allowed
    unless a rule says otherwise. Equal urls get equal verdicts.
    """
    placed = pages.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    ruled = rule_for(F.col("host"), F.col("path"), rules)
    paths = placed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")).withColumn("ruled", ruled)
    paths = paths.select("host", "path", "n", F.when(F.col("ruled").isNotNull(), F.col("n")).otherwise(0).alias("known"),
                         F.when(F.col("ruled.verdict") == "block", F.col("n")).otherwise(0).alias("bad"))
    named = path_templates(paths)
    purity = (F.sum("bad") + prior * prior_weight) / (F.sum("known") + prior_weight)
    judged = named.groupBy("host", "template").agg(purity.alias("purity"))
    known = named.join(judged, ["host", "template"]).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "template", "purity")
    learned = F.when(F.col("purity") >= reject_from, "block").otherwise("allow")
    return (placed.join(known, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumn("ruled", ruled)
            .select(*(F.col("row").getField(c).alias(c) for c in keep), "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", learned).alias("verdict"), "template", "purity"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id"])
