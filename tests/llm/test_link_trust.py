"""Host rules and link trust on a small web made up for the test."""

import pytest

from bridgeledger.llm import link_trust

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("good.org/", "allow"), ("example.com/de/", "block")]
SCHEMA = "page_id long, url string, html string, host string, path string, rule int"


def verdicts(spark, pages, **options):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = link_trust.judge(spark.createDataFrame([(*p, "x", "y", 1) for p in pages], SCHEMA), rules, **options).collect()
    assert len(found) == len(pages)
    return {r["page_id"]: r for r in found}


def test_the_longest_fitting_rule_decides(spark):
    pages = [(1, "http://A.Example.NET/en/x?q=/de/", None), (2, "https://example.net/EN/", ""), (3, "x://example.com/de/1#top", None),
             (4, "http://notexample.com/de/", None), (5, None, None), (6, "no address", None), (7, "http://Ä.com?a://b/c", None),
             (8, "http://net/", None), (9, "http://planet/", None), (10, "", None)]
    found = verdicts(spark, pages)
    assert {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in found.items()} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/EN/", "net/", "block"),
        3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("notexample.com", "/de/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("Ä.com", "", None, "allow"),
        8: ("net", "/", "net/", "block"), 9: ("planet", "/", None, "allow"), 10: ("", "", None, "allow")}


def test_scores_follow_links_and_equal_a_direct_computation(spark):
    links = {"good.org": ["a.com", "b.com", "b.com"], "a.com": ["b.com"], "b.com": [], "spam.com": ["bad.net", "bad.net", "a.com"],
             "friend.com": ["spam.com"], "odd.com": ["odd.com"]}
    pages = [(i, f"http://{h}/", "".join(f'<a class=x HREF="http://{t}/p">' for t in ts)) for i, (h, ts) in enumerate(links.items())]
    found = {r["host"]: r for r in verdicts(spark, pages, margin=0.3).values()}
    hosts = [*links, "bad.net"]
    out = {h: links.get(h, []) for h in hosts}
    into = {h: [s for s in hosts for t in out[s] if t == h] for h in hosts}

    def rank(ways, seeds):
        score = {h: float(h in seeds) for h in hosts}
        for _ in range(200):
            score = {h: 0.15 * (h in seeds) + 0.85 * sum(score[s] * (ways[s] or [s]).count(h) / len(ways[s] or [s]) for s in hosts) for h in hosts}
        return score

    trust, distrust = rank(out, {"good.org"}), rank(into, {"bad.net"})
    for host, row in found.items():
        assert (row["trust"], row["distrust"]) == pytest.approx((trust[host], distrust[host]), abs=0.01)
        assert row["verdict"] == ("allow" if host == "good.org" else "block" if distrust[host] - trust[host] > 0.3 else "allow")
    assert found["friend.com"]["verdict"] == "block" and found["a.com"]["verdict"] == "allow"


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
