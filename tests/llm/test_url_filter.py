"""URL verdicts: rules against a plain version, models by held-out accuracy."""

import math
import re

from pyspark.sql import functions as F

from ripplerank.llm.url_filter import LogRatios, Rule, best_cutoff, judge_urls
from tests.conftest import data_dir
from tests.llm.texts import rows_of

RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True), Rule("net", "/es/", False)]
# Made up: subdomains, look-alikes, upper case, ports, several "://", line feeds, no path, no host, nothing at all.
URLS = ["http://example.com/en/1", "https://a.Example.COM/en/1?x=/de/", "http://www.example.com/en/", "http://m.www.example.com/en/x#y",
        "http://notexample.com/en/", "http://example.com", "http://example.com/EN/", "http://example.com:80/en/", "//example.com/en/", "",
        None, "http://net/es/", "http://x.net/es", "http://x.net?u=http://a.com/", "x://y.com/a://b.com/en/", "http:///es/", "http://a\nb.com/c\nd?e",
        "http://" + "long." * 20_000 + "com/" + "x" * 100_000]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in rows_of(judge_urls(pages, RULES))}
    assert len(got) == 2 * len(URLS)
    for i, r in got.items():
        host, path, rule = plain(URLS[i % len(URLS)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule.name)
        assert r["verdict"] == ("allow" if rule.allow else "block") if rule else r["verdict"] in ("allow", "block")


def test_urls_without_a_rule_are_judged_like_those_with_one(spark):
    pages = spark.read.parquet(data_dir("sf0.1") + "/pages.parquet").select("page_id", "url")
    host, english = F.regexp_extract("url", "://([^/]*)", 1), F.col("url").contains("/en/")
    hosts = [r.host for r in pages.select(host.alias("host")).distinct().orderBy("host").collect()]
    # English pages of every second host are blocked; those of the other hosts, which no rule names, should be too.
    named = [Rule(h, "/", True) for h in hosts[::2]] + [Rule(h, "/en/", False) for h in hosts[::2]]
    judged = judge_urls(pages, named).join(pages.select("page_id", english.alias("english")), "page_id").where("rule is null").toPandas()
    assert judged.english.sum() > 100 and (~judged.english).sum() > 100
    assert (judged.verdict[judged.english] == "block").mean() > 0.95
    assert (judged.verdict[~judged.english] == "allow").mean() > 0.95


def test_no_pages_and_no_known_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert [r["verdict"] for r in rows_of(judge_urls(pages, RULES))] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_models_are_distributions():
    counts = {"a": 6, "b": 3, "\x03": 3, "\x02": 3, "\x02a": 3, "ab": 3, "b\x03": 3, "aa": 3}
    ratios = LogRatios(counts, {})
    total = sum(math.exp(ratios["a" + c]) / 256 for c in "ab\x03") + 253 * math.exp(ratios["az"]) / 256
    assert abs(total - 1) < 1e-9


def test_cutoff_separates():
    assert -0.2 < best_cutoff([(-1.0, 0, 5), (-0.2, 1, 4), (0.3, 9, 1), (2.0, 5, 0)]) < 0.3
    assert best_cutoff([(1.0, 2, 0)]) == -math.inf and best_cutoff([]) == -math.inf and best_cutoff([(1.0, 0, 2)]) == math.inf
