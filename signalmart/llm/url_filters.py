"""Exact URL rules looked up in a cascade of Bloom filters, without a join.

A page matches a rule when one of its keys (a parent domain plus the start of the
path) is the rule's key. All keys that the pages can ask for form a known
universe. The first filter holds the rules' keys. The second holds the keys of
the universe that the first takes for rules by mistake, the third the rules' keys
that the second takes for mistakes, and so on until no mistake is left. Within
that universe the answer is then exact, and the lookup is a few bit tests on
literals inside the scan.

The filters grow with the list and with the logarithm of the universe, not with
the pages, so they may travel with the plan. Everything here is built from
DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart.session import shared_dir

#: Longest list of rules that is looked up in filters; they then take some 10 MB of the plan.
FILTER_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """Bits in 64-bit words; a key sets ``hashes`` of them."""

    level: int
    size: int
    hashes: int
    words: tuple[int, ...]

    @staticmethod
    def positions(key: Column, level: int, size: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]

    @classmethod
    def build(cls, keys: DataFrame, count: int, level: int, hashes: int) -> BloomFilter:
        """A filter over column ``key`` that takes one other key in 2^hashes for its own."""
        size = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
        at = F.explode(F.array(*cls.positions(F.col("key"), level, size, hashes))).alias("at")
        set_bits = keys.select(at).groupBy(F.expr("at div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")
        )
        words = dict(set_bits.collect())
        return cls(level, size, hashes, tuple(words.get(i, 0) for i in range(size // 64)))

    def contains(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.get(words, F.floor(at / 64).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
            for at in self.positions(key, self.level, self.size, self.hashes)
        ]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class Cascade:
    """Exact membership of any key of the universe that the cascade was built over."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
        """``listed`` and ``universe`` have one column ``key``; ``universe_size`` is an upper bound."""
        inside = listed.distinct().checkpoint()
        count = inside.count()
        if not count:
            return cls(())
        hashes = max(1, math.ceil(math.log2(max(2.0, universe_size / count))))
        levels = [BloomFilter.build(inside, count, 0, hashes)]
        flags = universe.where(levels[0].contains(F.col("key"))).select("key", F.lit(False).alias("listed"))
        outside = (
            flags.unionByName(inside.select("key", F.lit(True).alias("listed")))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
            .where("NOT listed")
            .select("key")
            .checkpoint()
        )
        while count := outside.count():
            levels.append(BloomFilter.build(outside, count, len(levels), 1))
            inside, outside = outside, inside.where(levels[-1].contains(F.col("key"))).checkpoint()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.contains(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = [F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def page_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key a rule could match by: for each shape (labels of the host, length of the path) that rules have,
    the page's parent domain of so many labels with the start of its path."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    known = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("path_length")) for n, m in shapes])
    fitting = F.filter(known, lambda s: (s["labels"] <= labels) & (s["path_length"] <= F.length(path)))

    def key(shape: Column) -> Column:
        parent = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return F.struct(
            (F.length(parent) + shape["path_length"]).alias("length"),
            F.length(parent).alias("host_length"),
            F.concat(parent, F.substring(path, F.lit(1), shape["path_length"])).alias("key"),
        )

    return F.transform(fitting, key)


def _joined(parsed: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    """The longest rule of every page and its verdict by a join of keys, for lists too long for filters in a plan."""
    verdicts = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))
    best = (
        parsed.where("host != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(keys).alias("found"))
        .join(verdicts, F.col("found.key") == F.col("key"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("found", "verdict")).alias("best"))
    )
    judged = parsed.join(best, ["host", "path"], "left")
    verdict = F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    return judged.select(parsed.columns[0], "host", "path", F.col("best.found.key").alias("rule"), verdict)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", filter_rules: int = FILTER_RULES
) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL; pages without a rule are allowed.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; block wins if
    a key has both). A rule fits its host and all subdomains when the page's path
    starts with the rule's. Returns per row: the id, ``host``, ``path``, ``rule``
    (host and path together, null without one) and ``verdict``. Null and
    malformed URLs have an empty host, which no rule fits.

    The filters travel with the plan, at some 10 bytes a rule. A list of more than
    ``filter_rules`` rules is joined instead, with the same result.
    """
    shared_dir(pages.sparkSession)
    labels = F.size(F.split("host", r"\.")).alias("labels")
    rules = rules.select(F.concat("host", "path").alias("key"), labels, F.length("path").alias("n"), "verdict")
    shapes = sorted((r.labels, r.n) for r in rules.select("labels", "n").distinct().collect())
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not shapes:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = page_keys(F.col("host"), F.col("path"), shapes)
    n_rules = rules.count()
    if n_rules > filter_rules:
        return _joined(parsed, keys, rules)
    universe = parsed.where("host != ''").select(F.explode(keys).alias("k")).select("k.key")
    listed = Cascade.build(rules.select("key"), universe, max(1, pages.count()) * len(shapes))
    blocked = Cascade.build(rules.where("verdict = 'block'").select("key"), rules.select("key"), n_rules)
    hits = F.filter(keys, lambda k: listed.contains(k["key"]))
    judged = parsed.withColumn("rule", F.when(F.col("host") != "", F.array_max(hits)["key"]))
    verdict = F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)
