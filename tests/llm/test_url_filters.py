"""URL rules against a plain version, and templates learned from made-up sites."""

import random
import re

import pytest

from civiclake.llm.url_filters import RULES, judge_urls, url_verdicts, visible_text
from civiclake.sources.tables import read_source


def plain_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    """(host, path, rule, decision) of one URL."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, d) for d, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://example.com/en/a", "HTTP://WWW.Example.COM/en/", "http://m.example.com/en/?q=/x", "http://example.com/EN/", "http://x.net/es/1", "http://x.net/es",
        "http://com/a", "http://telecom/a", "http://a.com", "http://a.com?x=/", "http://a.org/x#/en/", "a://b://c.com/x", "http://É.net/fr/\nb", "http://a.net:80/fr/",
    ]
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(0, None, "x")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, decision = plain_rule(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), urls[row["page_id"]]
        assert row["verdict"] == (decision or "allow")


def test_templates_follow_their_labels(spark):
    """Most pages below /ads/ of a host are blocked by rules, so the others there are blocked too."""
    rules = (("block", "site.org", "/ads/1"), ("allow", "site.org", "/news/1"))
    rows = [(i, f"http://site.org/{part}/{i}/item{i % 7}") for part, start in (("ads", 10_000), ("news", 1_000)) for i in range(start, start + 400)]
    rows += [(90_001, "http://site.org/ads/2345/item1"), (90_002, "http://site.org/news/2345/item1"), (90_003, "http://other.org/ads/2345/item1")]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert {i: found[i]["verdict"] for i in (90_001, 90_002, 90_003)} == {90_001: "block", 90_002: "allow", 90_003: "allow"}
    assert found[90_001]["rule"] is None and found[90_001]["template"].startswith("/ads/*")


def test_templates_without_rules_follow_their_pages(spark, tmp_path):
    """Pages of made-up prose, and below /win/ made-up junk; no rule knows the host."""
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(120))
    rows = [(i, f"http://site.org/news/{i}", f"<html lang='en'><p>{prose()}</p>") for i in range(200)]
    rows += [(1000 + i, f"http://site.org/win/{i}", f"<html lang='en'><p>{re.sub('[aeiou]', '$', prose())}</p>") for i in range(30)]
    rows += [(2000, "http://site.org/win/77", None), (2001, "http://site.org/news/77", None), (2000, "http://site.org/win/77", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = url_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert all(r["rule"] is None and r["verdict"] == ("block" if r["path"].startswith("/win/") else "allow") for r in found)


def test_visible_text():
    page = "<html lang=en><style>p{}</style><script>var t='</p>';</script><!-- <p>no --><p>a &amp; <b>b</b><br>1 < 2<p>c<script>open"
    assert visible_text(page).split("\n") == ["", "a & b", "1 < 2", "c"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_pages(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    urls = {r["page_id"]: r["url"] for r in read_source(spark, data_dir, "pages").collect()}
    found = url_verdicts(spark, data_dir).collect()
    assert {r["page_id"] for r in found} == set(urls)
    for row in found:
        host, path, rule, decision = plain_rule(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in (decision,) if decision else ("allow", "block")


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
