"""Allow and block web addresses by pattern rules.

A rule is a regular expression over ``host/path``. Each rule is filed under
one literal word that every address it fits must contain: the one that is
rarest among the addresses at hand. An address looks up its own words, and
only the rules found that way run their expressions on it, so the cost of an
address doesn't rise with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.tables import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_IN_WORD = r"[^0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """``words``: whole words that any fitting address has. ``weight``: the rule with the greatest one decides."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for ``host/path``: it fits the host and its subdomains, for paths that start with the given one."""
    host, path = site[:site.index("/")], site[site.index("/"):]
    whole = [*re.split(NOT_IN_WORD, host), *re.split(NOT_IN_WORD, path)[:-1]]  # the last may go on in the address
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(w for w in whole if w), len(site))


#: Words of a host or path that mark addresses made for machines or adverts, not readers.
UNWANTED = ("ads", "adserver", "banner", "casino", "cart", "checkout", "doubleclick", "login", "porn", "signup", "track",
            "tracker", "xxx")
WORD_RULES = tuple(Rule(w, "block", rf"(?i)(^|[^0-9a-z]){w}([^0-9a-z]|$)", (w,)) for w in UNWANTED)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for a null and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _address_words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), NOT_IN_WORD))


def rule_index(addresses: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """File every rule under the word of its own that the fewest addresses have."""
    spark = addresses.sparkSession
    own = sorted({w.lower() for r in rules for w in r.words})
    wanted = spark.createDataFrame([(w,) for w in own], "word string")
    seen = {r["word"]: r["count"] for r in addresses.select(F.explode(_address_words(F.col("_address"))).alias("word"))
            .join(broadcast_if_small(wanted), "word").groupBy("word").count().collect()}  # at most a row for each rule word
    return spark.createDataFrame(
        [(min((w.lower() for w in r.words), key=lambda w: (seen.get(w, 0), w)), r.name, r.verdict, r.pattern, r.weight)
         for r in rules], "word string, rule string, verdict string, pattern string, weight int")


def filter_urls(df: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``df``.

    Of the rules that fit an address the one of greatest weight decides, among
    equals the first by name. Without one, ``rule`` is null and ``verdict`` is
    ``default``; so it is for null and malformed addresses. Every rule needs a
    word. Repeated rows stay; columns with the names of the new ones are
    replaced.
    """
    if any(not r.words for r in rules):
        raise ValueError("a rule without a literal word can't be filed: " + next(r.name for r in rules if not r.words))
    host, path = host_and_path(F.col(url_col))
    df = df.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    if not rules:
        return df.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    addresses = df.select(F.concat("host", "path").alias("_address")).distinct()
    found = (addresses.select("_address", F.explode(_address_words(F.col("_address"))).alias("word"))
             .join(broadcast_if_small(rule_index(addresses, rules)), "word")
             .where(F.expr("_address rlike pattern"))
             .groupBy("_address")
             .agg(F.min(F.struct((-F.col("weight")).alias("w"), "rule", "verdict")).alias("_best"))
             .select("_address", F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("verdict")))
    return (df.withColumn("_address", F.concat("host", "path")).join(found, "_address", "left").drop("_address")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
