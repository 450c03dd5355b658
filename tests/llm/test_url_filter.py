"""URL filter against regular expressions and a plain Python reading of its rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from trisketch.llm import queries, url_filter
from trisketch.llm.url_filter import Rule


def test_automaton_equals_regular_expressions():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab/.") for _ in range(rng.randrange(12))) for _ in range(400)] + ["é/a", "a" * 300]
    globs = ["", "**", "*", "a*b", "a**b", "*.a/**", "**/", "*a*a*", "é/*", "a" * 130 + "**", "***b", "**b*"]
    globs += ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(6)) for _ in range(40)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    patterns = [
        re.compile("".join(".*" if len(p) > 1 else "[^/]*" if p == "*" else re.escape(p) for p in re.findall(r"\*+|[^*]", g)), re.S)
        for g in globs
    ]
    expected = [max((k for k, p in enumerate(patterns) if p.fullmatch(t)), default=-1) for t in texts]
    assert url_filter.last_match(url_filter.compile_globs(globs), data, starts, ends).tolist() == expected


def test_odd_pages_and_rules(spark):
    rules = [Rule("a.org", "/x", "block"), Rule("org", "/x", "allow"), Rule("*.net", "/**/pdf/", "block"), Rule("b.org", "/", "one"), Rule("b.org", "/", "two")]
    cases = {
        "http://A.org/x1?q#f": ("a.org", "/x1", "a.org/x", "block"),
        "http://w.a.org/x": ("w.a.org", "/x", "a.org/x", "block"),
        "http://ba.org/x": ("ba.org", "/x", "org/x", "allow"),
        "http://c.com/a.org/x": ("c.com", "/a.org/x", None, "keep"),
        "ftp://a.org": ("a.org", "", None, "keep"),
        "s://w.x.net/1/2/pdf/3": ("w.x.net", "/1/2/pdf/3", "*.net/**/pdf/", "block"),
        "s://b.org/": ("b.org", "/", "b.org/", "two"),
        "a.org/x": ("", "", None, "keep"),
        "": ("", "", None, "keep"),
        None: ("", "", None, "keep"),
        "x\n://a.org/x" + "y" * 300_000: ("a.org", "/x" + "y" * 300_000, "a.org/x", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, None]], "url string, rule string").repartition(2)

    def judged(pages, rules):
        host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
        return pages.select("url", host, path, *url_filter.judge(host, path, rules, "keep")).collect()

    found = judged(pages, rules)
    assert len(found) == len(cases) + 1 and {r[0]: tuple(r[1:]) for r in found} == cases
    assert {tuple(r[3:]) for r in judged(pages, [])} == {(None, "keep")}
    assert judged(pages.limit(0), rules) == []


def test_judged_pages_equal_plain_reading(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = queries.judged_pages(spark, folder).join(queries.table(spark, folder, "pages").select("page_id", "url"), "page_id").collect()
    assert len(rows) == queries.table(spark, folder, "pages").count()
    for r in rows:
        _, found, rest = (r.url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if found else "", re.S).groups()
        fits = [q for q in queries.PAGE_RULES if ("." + host.lower()).endswith("." + q.host) and path.startswith(q.path)]
        best = max(fits, key=lambda q: len(q.host + q.path), default=None)
        assert (r.host, r.path) == (host.lower(), path)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))
    assert len({r.rule for r in rows}) >= 5
