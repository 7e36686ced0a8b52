"""Archives round-trip, and URL verdicts against a plain loop."""

import base64
import hashlib
import re

from fraudscope.llm import url_filter, warc

SCHEMA = "page_id long, url string, html string, digest string, host string"
sha = lambda s: base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()


def test_archives_hold_every_page(spark, tmp_path):
    # Made-up payloads: empty, null, equal, with archive marks inside, and longer than several segments.
    long = "é WARC/1.1\r\n\r\n0\r\n\r\n" * 5000
    html = {1: "a", 2: None, 3: "", 4: "a", 5: long, 6: "a", 7: "\r\n\r\nWARC/1.1\r\nx", 8: long + "y"}
    rows = [(i, f"http://x.example.com/{i}\r\n", h, "clash", "clash") for i, h in html.items()]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    pages = warc.reassemble(warc.read_records(spark, str(tmp_path / "a")))
    payloads = {r.page_id: bytes(r.payload).decode() for r in pages.collect() if r.record_type == "response"}
    assert payloads == {3: "", 5: long, 6: "a", 7: html[7], 8: html[8]}
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(pages).collect()}
    best = {"": 3, "a": 6, long: 5, html[7]: 7, html[8]: 8}
    for i, h in html.items():
        h = h or ""
        kind = ("response", None) if best[h] == i else ("revisit", best[h])
        assert got[i] == (len(h.encode()), sha(h), *kind)


def test_missing_segment_is_noticed(spark, tmp_path):
    rows = [(1, None, "x" * 100_000, "", "")]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    records = warc.read_records(spark, str(tmp_path / "a"))
    assert warc.reassemble(records.union(records)).first().complete
    for lost in (2, 7):
        assert not warc.reassemble(records.where(f"segment != {lost}")).first().complete
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert warc.read_records(spark, str(tmp_path / "b")).count() == 0


def verdict(url):
    """Rule and verdict by the wording of the rules."""
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[2]), m[3]) if m else ("", "")
    fit = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    urls = [
        "http://a.example.net/en/1", "http://a.EXAMPLE.net/de/1", "x://notexample.net/en/", "http://b.example.com/de/?x", None, "",
        "example.org/fr/", "http://b.example.org/fr/#a", "http://example.org/fr", "http://É.org/fr/://net/", "a://net", "a\n://net/", "http://example.com?/de/",
    ]
    rows = [(i, u, None, "", "clash") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, u in enumerate(urls):
        host, path, rule, ruling = verdict(u)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), u
        assert got[i].verdict == ruling if ruling else got[i].verdict in ("allow", "block")
    assert url_filter.judge_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trust_and_distrust_follow_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [
        (1, "http://good.org/fr/", link("friend.example"), "", ""),
        (2, "http://friend.example/", link("far.example"), "", ""),
        (3, "http://far.example/", None, "", ""),
        (4, "http://bad.net/", None, "", ""),
        (5, "http://farm.example/", link("bad.net") * 3 + '<a href="/own">x</a>', "", ""),
        (6, "http://outer.example/", link("farm.example"), "", ""),
        (7, "http://alone.example/", "<a href='//alone.example/y'>", "", ""),
    ]
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block", 7: "allow"}
