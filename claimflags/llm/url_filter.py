"""Judging URLs by host and path rules with a sort-merge range join."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import shuffle_width

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LABEL_END, AFTER_LABEL_END = "\x01", "\x02"
SAMPLED_PER_BUCKET = 32
PAGES_PER_GROUP = 250_000


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Canonical key: labels from the top-level domain down, each with an end mark.

    The keys of a host and all its subdomains start with the host's own key, so
    in key order they are one interval, which no other host's key falls into.
    """
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, LABEL_END), F.lit(LABEL_END))


class HostRules:
    """The rules of one host: paths are looked up by every length that occurs."""

    def __init__(self, key: str):
        self.key, self.by_path = key, {}
        self.lengths: list[int] = []

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.by_path[path] = min((rule, verdict), self.by_path.get(path, (rule, verdict)))
        self.lengths = sorted({len(p) for p in self.by_path}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.by_path[path[:n]] for n in self.lengths
                     if n <= len(path) and path[:n] in self.by_path), None)


def sweep(pages: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Walk pages and rules in key order, keeping a stack of the rules in force."""
    pages = pages.sort_values("key", kind="stable")
    rules = rules.sort_values(["key", "path"], kind="stable")
    coming = list(zip(rules["key"], rules["path"], rules["rule"], rules["verdict"]))
    stack: list[HostRules] = []
    at, found = 0, []
    for key, path in zip(pages["key"], pages["path"]):
        while at < len(coming) and coming[at][0] <= key:
            own = coming[at][0]
            while stack and not own.startswith(stack[-1].key):
                stack.pop()
            if not stack or stack[-1].key != own:
                stack.append(HostRules(own))
            stack[-1].add(*coming[at][1:])
            at += 1
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        fits = [rule for rule in (host.longest(path) for host in stack) if rule]
        # Deeper hosts come later in the stack and win ties.
        found.append(max(enumerate(fits), key=lambda f: (len(f[1][0]), f[0]))[1] if fits
                     else (None, None))
    return pages.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path; the longest
    host and path together wins, then the longer host. Pages that no rule fits
    get ``default`` and a null rule.

    Pages are cut into key ranges at positions taken from a bounded sample; a
    page's hashed id breaks ties, so pages of one large host fill several
    ranges. A rule goes to each range that its interval meets. Ranges of more
    than ``PAGES_PER_GROUP`` pages are dealt into parts, so that a task's memory
    does not grow with the table.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. A null
    URL, or one without ``://``, has an empty host and path, which only a rule
    with empty host and path fits. Rules with a null host or path are ignored,
    repeated ones count once. Other columns are ignored; an empty table of
    pages gives an empty result, an empty table of rules the default.
    """
    buckets = shuffle_width(pages)
    parts = max(1, -(-pages.count() // (buckets * PAGES_PER_GROUP)))
    parsed = (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
              .select("page_id", url_host(F.col("url")).alias("host"),
                      url_path(F.col("url")).alias("path"))
              .withColumn("key", host_key(F.col("host")))
              .withColumn("salt", F.hex(F.xxhash64("page_id", "path"))))
    position = F.concat("key", "salt")
    sample = sorted(r[0] for r in parsed.orderBy(F.xxhash64("salt")).limit(SAMPLED_PER_BUCKET * buckets)
                    .select(position).collect())
    cuts = sample[SAMPLED_PER_BUCKET::SAMPLED_PER_BUCKET]

    @F.pandas_udf("int")
    def bucket_of(places: pd.Series) -> pd.Series:
        return places.map(lambda place: bisect.bisect_right(cuts, place)).astype("int32")

    first = bucket_of("key")
    last = bucket_of(F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(AFTER_LABEL_END)))
    spread = (rules.select("host", "path", "verdict").where("host is not null and path is not null")
              .distinct()
              .withColumn("host", F.translate("host", UPPER, LOWER))
              .select("path", "verdict", F.concat("host", "path").alias("rule"),
                      host_key(F.col("host")).alias("key"))
              .withColumn("first", first).withColumn("last", last)
              .select("key", "path", "rule", "verdict",
                      F.explode(F.sequence("first", "last")).alias("bucket"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def judge(page_rows: pd.DataFrame, rule_rows: pd.DataFrame) -> pd.DataFrame:
        if page_rows.empty:
            return pd.DataFrame(columns=["page_id", "host", "path", "rule", "verdict"], dtype=object)
        judged = sweep(page_rows, rule_rows)
        judged["verdict"] = judged["verdict"].fillna(default)
        return judged[["page_id", "host", "path", "rule", "verdict"]]

    # Ids travel as text, since pandas would turn whole numbers with nulls into floats.
    return (parsed.withColumn("bucket", bucket_of(position))
            .withColumn("part", F.pmod(F.xxhash64("salt"), F.lit(parts)).cast("int")).drop("salt")
            .withColumn("page_id", F.col("page_id").cast("string")).groupBy("bucket", "part")
            .cogroup(spread.groupBy("bucket", "part"))
            .applyInPandas(judge, "page_id string, host string, path string, rule string, "
                                  "verdict string")
            .withColumn("page_id", F.col("page_id").cast(parsed.schema["page_id"].dataType)))
