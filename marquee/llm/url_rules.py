"""URL filters: listed host and path rules, and rules mined from labelled URLs."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNWANTED = "unwanted"
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.7
# Unwanted urls behind every rule, and standard deviations by which they exceed those that chance would give.
MIN_UNWANTED = 20
MIN_DEVIATIONS = 4.0


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty like :func:`host_of`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest listed rule that fits, and its verdict; null if none does.

    A rule such as ``example.org/news`` fits the host and its subdomains where
    the path begins with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a url: parts and words of its host, path segments and query keys.

    Digits in the path count as ``0``.
    """
    host = host_of(url)
    parts = F.split(host, r"\.")
    size = F.size(parts)
    keys = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "=[^&]*", "")
    kinds = {
        "scheme": F.array(F.regexp_extract(url, "^([A-Za-z]+)://", 1)),
        "site": F.array(F.array_join(F.slice(parts, F.greatest(size - 1, F.lit(1)), F.lit(2)), ".")),
        "name": F.array(F.try_element_at(parts, F.when(size > 2, size - 2))),
        "sub": F.array(F.array_join(F.slice(parts, F.lit(1), F.greatest(size - 3, F.lit(0))), ".")),
        "word": F.split(host, "[._-]"),
        "section": F.split(F.regexp_replace(path_of(url), "[0-9]+", "0"), "/"),
        "query": F.split(keys, "&"),
    }

    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(f"{kind}:"), v))

    return F.array_distinct(F.concat(*[named(kind, values) for kind, values in kinds.items()]))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_unwanted: int = MIN_UNWANTED) -> list[list[str]]:
    """Token combinations that tell unwanted urls.

    ``labelled`` has ``url`` and ``unwanted``, a boolean.  Combinations that
    at least ``min_support`` of the urls share and are unwanted for become
    rules if urls with them are unwanted with ``min_confidence``.  At least
    ``min_unwanted`` unwanted urls must stand behind a rule, and so many more
    than their share of all urls that it isn't chance.  A rule that only
    narrows another one is left out.

    Three steps keep FP-growth small without changing the rules.  A token that
    is a rule by itself needs no combinations.  One that every url has adds
    nothing to them.  Tokens that always occur together are mined as one, and
    each of them stands in the rules found.
    """
    urls = labelled.where("url is not null and unwanted is not null").select(
        "url", "unwanted", F.monotonically_increasing_id().alias("row"))
    total, unwanted = urls.agg(F.count("*"), F.count_if("unwanted")).first()
    if not unwanted:
        return []
    least_hits = max(min_support * total, min_unwanted, 1)
    tokens = urls.select("row", "unwanted", F.xxhash64("url").cast("decimal(20,0)").alias("hash"),
                         F.explode_outer(url_tokens(F.col("url"))).alias("token"))
    # Tokens of the same urls have the same sum of hashes.
    frequent = (tokens.where("token is not null").groupBy("token")
                .agg(F.count_if("unwanted").alias("hits"), F.count("*").alias("n"), F.sum("hash").alias("urls"))
                .where(F.col("hits") >= least_hits).collect())

    def telling(hits: float, n: float) -> bool:
        expected = n * unwanted / total
        spread = (expected * (1 - unwanted / total)) ** 0.5
        return hits >= min_confidence * n and hits - expected > MIN_DEVIATIONS * spread

    alone = {r["token"] for r in frequent if telling(r["hits"], r["n"])}
    together = defaultdict(list)
    for r in frequent:
        if r["token"] not in alone and r["n"] < total:
            together[r["n"], r["urls"]].append(r["token"])
    rules = [[token] for token in sorted(alone)]
    if not together:
        return rules
    groups = {min(group): sorted(group) for group in together.values()}
    named = labelled.sparkSession.createDataFrame(
        [(token, name) for name, group in groups.items() for token in group], "token string, name string")
    baskets = (tokens.join(F.broadcast(named), "token", "left").groupBy("row")
               .agg(F.collect_set("name").alias("names"), F.first("unwanted").alias("unwanted"))
               .select(F.when(F.col("unwanted"), F.array_append("names", F.lit(UNWANTED)))
                       .otherwise(F.col("names")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=least_hits / total, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.element_at("consequent", 1) == UNWANTED)
             .select(F.sort_array("antecedent").alias("names"), (F.col("support") * total).alias("hits"),
                     (F.col("support") * total / F.col("confidence")).alias("n")).collect())
    least: list[frozenset] = []
    for names in sorted((frozenset(r["names"]) for r in found if telling(r["hits"], r["n"])), key=lambda t: (len(t), sorted(t))):
        if not any(rule <= names for rule in least):
            least.append(names)
    return rules + [sorted(rule) for names in least for rule in product(*(groups[name] for name in sorted(names)))]


def fits_mined_rule(url: Column, rules: list[list[str]]) -> Column:
    """Whether a url has all tokens of a mined rule.

    Rules are looked up by one of their tokens, so a url is held only against
    the rules filed under tokens it has.
    """
    if not rules:
        return F.lit(False)
    index = defaultdict(list)
    filed = defaultdict(int)
    for rule in rules:
        for token in rule:
            filed[token] += 1
    for rule in rules:
        index[min(rule, key=lambda t: (filed[t], t))].append(rule)
    lookup = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    tokens = url_tokens(url)
    return F.exists(tokens, lambda token: F.coalesce(F.exists(
        F.try_element_at(lookup, token), lambda rule: F.size(F.array_except(rule, tokens)) == 0), F.lit(False)))


def judge_urls(pages: DataFrame, rules: dict[str, str], mined: list[list[str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's url.

    A listed rule decides where one fits.  Elsewhere a url is blocked if it
    fits a mined rule, and allowed otherwise, as are null urls.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(fits_mined_rule(F.col("url"), mined), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))
