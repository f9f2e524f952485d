"""URL filtering by written rules and by association rules mined from labelled addresses."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from hoopscope.llm.storage import packed_columns, stored

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VERDICT = "verdict:"
_PARTS = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, _ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, _ADDRESS, 2))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null: its host or a subdomain, and the start of its path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Different tokens of an address: the labels of its host and the segments of its path."""
    parts = lambda text, mark, kind: F.transform(F.filter(F.split(text, mark), lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))
    return F.array_distinct(F.concat(parts(host, r"\.", "host:"), parts(path, "/", "path:")))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8, least: int = 10) -> DataFrame:
    """Rules ``tokens`` -> ``verdict`` with their ``confidence``, by FP-growth over token sets with their label.

    ``labelled`` has ``tokens`` and ``verdict``.  Rules below either threshold
    are pruned, and so are rules no surer than one on part of their tokens.
    Each rule rests on ``least`` labelled addresses or more: a share of few
    addresses could be a single one, whose every token would make a rule.
    """
    items = stored(labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items")), "labelled-urls")
    support = min(1.0, max(support, least / max(items.count(), 1)))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rules = stored(found.where(F.col("consequent")[0].startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 99).alias("verdict"),
        "confidence"), "url-rules")
    # Meet each rule's token subsets through one shared token, not by comparing all rules.
    part = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    weaker = (rules.withColumn("token", F.explode("tokens")).join(part.withColumn("token", F.col("part")[0]), "token")
              .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
                     & (F.col("same") == F.col("verdict")) & (F.col("sure") >= F.col("confidence"))))
    return rules.join(weaker.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, default: str = "allow",
               support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of the column ``url``.

    The longest written rule that fits decides.  Addresses without one are
    judged by association rules, mined from ``labelled`` only (``url`` and
    ``verdict``; null verdicts are ignored): the surest rule whose tokens an
    address holds, of equally sure ones the longer, then ``block`` before
    ``allow``; without any rule the verdict is ``default``.  The written rules
    teach nothing: they are bound to their hosts.  Columns of the four names
    are replaced.

    An inverted index maps each token to the rules it occurs in.  It is asked
    once for each different combination of indexed tokens, however many
    addresses share it.
    """
    host, path = host_and_path(F.col("url"))
    rest = pages.drop("host", "path", "rule", "verdict")
    pages = pages.select(packed_columns(rest).alias("page"), F.col("url"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    written = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    tokens = url_tokens(F.col("host"), F.col("path"))
    examples = labelled.where("verdict is not null").select(url_tokens(*host_and_path(F.col("url"))).alias("tokens"), "verdict")
    mined = stored(mine_rules(examples, support, confidence), "url-rules")
    index = mined.select(F.explode("tokens").alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence")
    # Each indexed token is in a share of at least ``support`` of the labelled addresses, so there are few.
    known = F.broadcast(index.agg(F.collect_set("token").alias("_known")))
    pages = (pages.crossJoin(known).withColumn("_tokens", F.when(F.col("rule").isNull(), F.array_sort(
        F.array_intersect(tokens, "_known")))).drop("_known"))
    sets = pages.select("_tokens").where("size(_tokens) > 0").distinct()
    surest = F.struct("confidence", F.size("needed").alias("length"), "verdict")
    judged = (sets.withColumn("token", F.explode("_tokens")).join(index, "token")
              .where(F.size(F.array_except("needed", "_tokens")) == 0)
              .groupBy("_tokens").agg(F.max(surest)["verdict"].alias("_mined")))
    # Many addresses share one combination, or have none: each combination meets its addresses in several parts.
    pages = pages.withColumn("_part", F.pmod(F.xxhash64("url", F.monotonically_increasing_id()), F.lit(_PARTS)))
    judged = judged.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_PARTS - 1).cast("bigint"))))
    return (pages.join(judged, ["_tokens", "_part"], "left")
            .withColumn("verdict", F.coalesce(written[F.col("rule")], "_mined", F.lit(default)))
            .select("page.*", "host", "path", "rule", "verdict"))
