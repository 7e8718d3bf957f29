"""Judging URLs by rules, and those that no rule fits by how their characters follow each other."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
# Kept are runs of characters that are at least this share of all; so each length has at most a hundred thousand.
LEAST_SHARE = 1e-5
TRUST = 4.0
BIN = 0.01
MAX_COUNTED = 300_000
MAX_CACHED = 300_000
START, END = "\x02", "\x03"
COUNTS = ["allowed_0", "blocked_0", "allowed_1", "blocked_1"]
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on the URLs of a host and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, URL_PARTS, part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, and the longest of the rules that fit, with its verdict in ``allow``."""
    host, path = url_parts(F.col("url"))
    rule = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        rule = F.when(r.fits(), F.struct(F.lit(r.name).alias("rule"), F.lit(r.allow).alias("allow"))).otherwise(rule)
    return pages.select("page_id", "url", host.alias("host"), path.alias("path")).select("*", rule.alias("_rule")).select(
        "page_id", "url", "host", "path", "_rule.rule", "_rule.allow")


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of up to ``ORDER + 1`` characters occurs, by column of ``COUNTS``."""
    counted = [Counter() for _ in COUNTS]

    def flush() -> pa.RecordBatch:
        runs = list(set().union(*counted))
        columns = [pa.array(runs, pa.string())] + [pa.array([c[r] for r in runs], pa.int64()) for c in counted]
        for c in counted:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, names=["run", *COUNTS])

    for batch in batches:
        for url, allow, half in zip(*(batch.column(c).to_pylist() for c in ("url", "allow", "half"))):
            text, counts = START + url + END, counted[2 * half + (not allow)]
            for size in range(1, ORDER + 2):
                counts.update(text[i : i + size] for i in range(len(text) - size + 1))
            if sum(map(len, counted)) >= MAX_COUNTED:
                yield flush()
    yield flush()


class LogRatios(dict):
    """By a character and those before it: the logarithm of how much likelier it is in allowed URLs than in blocked ones.

    Each model is a Markov chain of variable order. The share of a character
    after a context is mixed with that after the next shorter one, which weighs as
    much as ``TRUST`` occurrences; contexts that were not kept add nothing.
    """

    def __init__(self, allowed: dict[str, int], blocked: dict[str, int]):
        super().__init__()
        self.models = [(c, sum(n for run, n in c.items() if len(run) == 1 and run != START)) for c in (allowed, blocked)]

    def __missing__(self, run: str) -> float:
        logs = []
        for counts, symbols in self.models:
            share = (counts.get(run[-1], 0) + TRUST / 256) / (symbols + TRUST)
            for size in range(2, len(run) + 1):
                context = counts.get(run[-size:-1], 0)
                if not context:
                    break
                share = (counts.get(run[-size:], 0) + TRUST * share) / (context + TRUST)
            logs.append(math.log(share))
        if len(self) >= MAX_CACHED:
            self.clear()
        self[run] = logs[0] - logs[1]
        return self[run]

    def of(self, url: str | None) -> float:
        """The mean over the characters of a URL and its end."""
        text = START + (url or "") + END
        return sum(self[text[max(0, i - ORDER) : i + 1]] for i in range(1, len(text))) / (len(text) - 1)


def _ratios(kept: dict[str, tuple], halves: tuple[int, ...]) -> LogRatios:
    of = lambda label: {run: n for run, counts in kept.items() if (n := sum(counts[2 * half + label] for half in halves))}
    return LogRatios(of(0), of(1))


def _scored(urls: DataFrame, kept, uses: dict[int, tuple[int, ...]]) -> DataFrame:
    """Add ``ratio``; a URL of half h is scored by the counts of the halves ``uses[h]``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {half: _ratios(kept.value, halves) for half, halves in uses.items()}
        for batch in batches:
            ratios = [models[half].of(url) for url, half in zip(batch.column("url").to_pylist(), batch.column("half").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ratios, pa.float64())], names=[*batch.schema.names, "ratio"])

    return urls.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in urls.dtypes) + ", ratio double")


def best_cutoff(bins: list[tuple[float, int, int]]) -> float:
    """The ratio from which on to allow, given how many allowed and blocked URLs have each ratio.

    It makes the shares of wrongly judged URLs on both sides smallest in sum. Without
    blocked URLs all are allowed, without allowed ones none.
    """
    allowed, blocked = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not allowed or not blocked:
        return math.inf if blocked else -math.inf
    lost, kept_out, best, before = 0, 0, (math.inf, 0.0), -math.inf
    for ratio, a, b in sorted(bins):
        cutoff = (before + ratio) / 2 if before > -math.inf else ratio
        best = min(best, (lost / allowed + 1 - kept_out / blocked, cutoff))
        lost, kept_out, before = lost + a, kept_out + b, ratio
    return min(best, (lost / allowed + 1 - kept_out / blocked, before + BIN))[1]


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict on every URL: the longest rule's, or what URLs like it get from the rules.

    ``pages`` has ``page_id`` and ``url``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``ratio``.

    The URLs that rules allow and those that rules block each give a model of
    which character follows which, from counts over all of them. ``ratio`` is the
    mean, over a URL's characters, of the logarithm of how much likelier the first model finds
    them than the second. Its cutoff is set on the same URLs, each half of them
    scored by the counts of the other half.

    A null URL is judged as an empty one. Repeated rows stay, and count. If rules
    block nothing, what they do not mention is allowed. Other columns are ignored. ``rules`` is a
    short list, as every rule is a part of the query.
    """
    context = pages.sparkSession.sparkContext
    ruled = with_rules(pages, rules).withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)).cast("int"))
    known = ruled.where("rule is not null").select("url", "allow", "half")
    runs = known.mapInArrow(_count_runs, "run string, " + ", ".join(f"{c} long" for c in COUNTS))
    totals = runs.groupBy("run").agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("n", sum(F.col(c) for c in COUNTS))
    symbols = known.agg(F.sum(F.length("url") + 1)).first()[0] or 0
    kept = context.broadcast({r[0]: tuple(r[1:5]) for r in totals.where(F.col("n") >= symbols * LEAST_SHARE).drop("n").toLocalIterator()})
    bins = _scored(known, kept, {0: (1,), 1: (0,)}).groupBy(F.round(F.col("ratio") / BIN).alias("bin")).agg(
        F.count_if("allow"), F.count_if(~F.col("allow"))).collect()
    cutoff = best_cutoff([(b * BIN, a, r) for b, a, r in bins])
    scored = _scored(ruled, kept, {0: (0, 1), 1: (0, 1)})
    allow = F.coalesce("allow", F.col("ratio") >= cutoff)
    return scored.select("page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "ratio")
