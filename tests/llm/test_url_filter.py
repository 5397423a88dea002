"""Addresses judged by the automaton, by plain string tests and by SQL."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa

from sentimill.llm import jobs
from sentimill.llm.url_filter import GlobAutomaton, UrlRule, judge_urls

PAGES = "page_id bigint, url string"


def as_regex(glob: str) -> re.Pattern:
    parts = re.findall(r"\*\*|.", glob, re.S)
    return re.compile("".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts), re.S)


def test_automaton_equals_regular_expressions():
    rng = random.Random(8)
    globs = ["".join(rng.choices(["a", "b", "é", "/", "*", "**", "?"], k=rng.randint(0, 7))) for _ in range(150)]
    texts = ["".join(rng.choices("abé/", k=rng.randint(0, 9))) for _ in range(400)] + [None, "a" * 5000 + "/b"]
    found = GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
    patterns = [as_regex(glob) for glob in globs]
    assert found == [next((i for i, p in enumerate(patterns) if p.fullmatch(t or "")), -1) for t in texts]
    assert GlobAutomaton([]).first_match(pa.array(["a", ""])).tolist() == [-1, -1]


# Invented addresses, some of them broken.
URLS = ["http://WWW.Example.com/en/1", "http://example.com/en/", "http://a.example.com/en", "http://badexample.com/en/",
        "https://x.net/fr/1?u=http://y.com/", "ftp://net/es/", "http://x.NET", "http://x.net/FR/", "no address", "",
        None, "://com/", "a\nb://shop.com/x\ny#z", "http://com?/", "http://é.com/" + "long/" * 20_000]


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, url, "kept", 1) for i, url in enumerate(URLS)], PAGES + ", rule string, id int")
    rows = judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.rule, r.verdict) for r in rows] == [
        ("www.example.com", "www.example.com/en/", "allow"), ("example.com", "example.com/en/", "block"),
        ("a.example.com", "com/", "allow"), ("badexample.com", "com/", "allow"), ("x.net", "net/fr/", "block"),
        ("net", "net/es/", "block"), ("x.net", None, "allow"), ("x.net", None, "allow"), ("", None, "allow"),
        ("", None, "allow"), ("", None, "allow"), ("com", "com/", "allow"), ("shop.com", "com/", "allow"),
        ("com", None, "allow"), ("é.com", "com/", "allow")]
    assert [r.path for r in rows][-3:] == ["/x\ny", "", "/" + "long/" * 20_000]
    assert rows[0].id == 1 and judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_rules_with_wildcards_and_a_strict_default(spark):
    rules = [UrlRule("allow", "docs-?.org", "/v*/ref"), UrlRule("block", "docs-?.org", "/v*/ref/old")]
    urls = ["http://docs-1.org/v2/reference", "http://docs-1.org/v2/x/ref", "http://m.docs-a.org/v/ref/older"]
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES)
    assert [r.verdict for r in judge_urls(pages, rules, default="block").orderBy("page_id").collect()] == [
        "allow", "block", "block"]


def test_job_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = duckdb.read_parquet(f"{folder}/pages.parquet")  # read by the SQL below under its name
        expected = duckdb.query_df(pages.df(), "pages", jobs.JUDGED_URLS_SQL).fetchall()
        assert sorted(map(tuple, jobs.judged_urls(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
