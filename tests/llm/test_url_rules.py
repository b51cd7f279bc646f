"""Address rules against regular expressions and a plain reading of the host rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from aisle.llm.url_rules import ALLOW, BLOCK, HOST_RULES, JUNK, GlobAutomaton, HostRule, judge_addresses

SCHEMA = "page_id long, url string, Host string, `a.b` int"


def as_regex(glob: str) -> re.Pattern:
    parts = re.findall(r"\\.|\*\*|.", glob, re.S)
    wild = {"**": "(?s:.*)", "*": "[^/?]*", "?": "[^/?]"}
    return re.compile("".join(wild.get(p) or re.escape(p[-1]) for p in parts))


def plain_verdict(url: str | None) -> tuple:
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host, path, query = re.match(r"([^/?#]*)([^?#]*)(\?[^#]*)?", after).groups("")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in HOST_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    junk = [g for g in JUNK if as_regex(g).fullmatch(f".{host}{path}{query}")]
    return host, path, None, JUNK[max(junk, key=len)] if junk else ALLOW


def test_automaton_equals_regular_expressions():
    pick = random.Random(5)
    globs = ["", "*", "**", "?", "a?", "*é/**", "\\*a", "a\\?*"] + [
        "".join(pick.choices(["a", "b", "é", "/", "?", "*", "**"], k=pick.randrange(1, 9))) for _ in range(120)]
    strings = ["", "é", "*a", "a?b", "/"] + ["".join(pick.choices("abé/?", k=pick.randrange(12))) for _ in range(300)]
    found = GlobAutomaton(globs).matches([s.encode() for s in strings])
    for row, s in zip(found, strings):
        assert row.tolist() == [bool(as_regex(g).fullmatch(s)) for g in globs], s
    assert GlobAutomaton([]).matches([b"a"]).shape == (1, 0) and GlobAutomaton(["*"]).matches([]).shape == (0, 1)


def test_verdicts_equal_plain_reading(spark):
    pick = random.Random(6)
    hosts = ["com", "Example.com", "www.EXAMPLE.com", "a.www.example.com", "notexample.com", "x.net", "free-bets.example.org",
             "adult-education.org", "adult-x.org", "xcom", "com.org", "a.com:80", "net", "", "ünï.net", "antispam.org"]
    paths = ["", "/", "/en/", "/en", "/EN/a", "/es/1", "/fr/", "?q=x.com/", "#x.com/", "/a?b=/en/", "/es/\nline", "//", "/x/wp-login.php"]
    urls = [f"{s}{h}{p}" for s in ["http://", "", "HTTPS://"] for h in hosts for p in paths]
    urls += [None, "", "://", "http://a.com/?u=http://b.net/es/", "http://x.org/" + "é*" * 20_000 + "casino", "http://" + "a." * 9000 + "net/es/"]
    urls += pick.choices(urls, k=50)
    rows = [(k, u, "clash", k) for k, u in enumerate(urls)]
    found = judge_addresses(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert set(found.columns) == {"page_id", "url", "a.b", "host", "path", "rule", "verdict"}
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()) == Counter(
        (k, *plain_verdict(u)) for k, u, *_ in rows)
    assert judge_addresses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_own_rules_replace_the_given_ones(spark):
    pages = spark.createDataFrame([("ftp://a*b.org/x?y",), ("ftp://axb.org/x",)], "address string")
    rules = [HostRule("a*b.org", "/", BLOCK)]
    assert [r.verdict for r in judge_addresses(pages, "address", rules, {}).collect()] == [BLOCK, ALLOW]
