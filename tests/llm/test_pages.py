"""Operators on web pages and vectors, on small made-up rows that include odd ones."""

import numpy as np

from pricebook.llm import hosts, main_text, vector_search, warc

PAGE = "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x'>Menu</a></li></ul></nav><article><h1>Head &amp; line</h1><p>First  text\n here.<br><p>Second text here.</p></article><footer>&copy; us</footer></body></html>"


def test_blocks_hold_their_text_and_path():
    assert [text for _, text, _ in main_text.blocks(PAGE)] == ["Menu", "Head & line", "First text here.", "Second text here.", "© us"]
    assert main_text.blocks("") == [] and main_text.blocks("<!-- open <p>x") == [] and [b[1] for b in main_text.blocks("a < b")] == ["a < b"]


def test_articles_are_extracted(spark):
    pages = spark.createDataFrame([(k, PAGE.replace("First", f"Part {k}"), "old") for k in range(40)] + [(40, None, ""), (41, "", None)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(pages, main_text.fit(pages, sample=80)).collect()}
    assert found[3] == "Head & line\n\nPart 3 text here.\n\nSecond text here." and found[40] == found[41] == ""


def test_archives_round_trip(spark, scratch_dir):
    long = "é" * 80
    rows = [(5, "http://a.b/x y", long), (-1, None, long), (7, "u", None), (8, "u", "short"), (9, "u", "short"), (10, "u", long + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, scratch_dir + "/warc", file_bytes=300)
    assert manifest.count() > 1 and sum(r["records"] for r in manifest.collect()) == len(rows)
    found = {r["key"]: r for r in warc.read_archives(spark, scratch_dir + "/warc").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {k: ("revisit", -1) if k == 5 else ("response", None) for k, _, _ in rows}
    assert all(bytes(found[k]["payload"]).decode() == (text or "") for k, _, text in rows if k != 5)
    assert found[5]["payload_bytes"] == 160 and found[5]["payload_digest"] == found[-1]["payload_digest"]


def test_rules_come_first_and_distrust_follows_links_backwards(spark):
    link = lambda host: f'<a href="https://{host}/">'
    rows = [(1, "https://x.bad.net/a", link("farm.org")), (2, "http://FARM.org/p?q", link("x.bad.net")), (3, "http://good.com/en/", link("friend.org")),
            (4, "http://friend.org#x", ""), (5, None, None), (6, "no host", ""), (7, "http://good.com/other", "")]
    rules = [hosts.Rule("block", "net", "/"), hosts.Rule("allow", "good.com", "/en/")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in hosts.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("x.bad.net", "/a", "net/", "block"), 2: ("farm.org", "/p", None, "block"), 3: ("good.com", "/en/", "good.com/en/", "allow"),
                     4: ("friend.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("good.com", "/other", None, "allow")}


def verdicts(spark, linked: dict[str, list[str]]) -> dict[str, str]:
    """The verdict on one page of each host, which links to the given hosts; all of net is blocked."""
    rows = [(f"https://{host}/", "".join(f'<a href="https://{t}/">' for t in targets)) for host, targets in linked.items()]
    judged = hosts.judge(spark.createDataFrame(rows, "url string, html string"), [hosts.Rule("block", "net", "/")])
    return {r["host"]: r["verdict"] for r in judged.collect()}


def test_distrust_starts_at_blocked_hosts_without_pages(spark):
    assert verdicts(spark, {"farm.org": ["bad.net", "worse.net"], "clean.org": ["other.org"]}) == {"farm.org": "block", "clean.org": "allow"}


def test_few_links_towards_blocked_hosts_block_nothing(spark):
    chain = {f"c{k}.org": [f"c{k - 1}.org"] for k in range(2, 15)}
    found = verdicts(spark, {"bad.net": [], "news.org": ["bad.net", *(f"good{k}.org" for k in range(19))], "c1.org": ["bad.net"], **chain})
    assert found.pop("bad.net") == "block" and found.pop("news.org") == "allow"
    assert found == {f"c{k}.org": "block" if k <= 4 else "allow" for k in range(1, 15)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((700, 8)).round(1)
    vectors[10:400] = vectors[10]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] + [1.0] * 7), (1300, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(df, df["vec_id"] % 100 == 0, 5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    for q in range(0, 700, 100):
        away = np.sqrt(np.square(vectors - vectors[q]).sum(1))
        wanted = [k for k in np.lexsort((np.arange(700), away)).tolist() if k != q][:5]
        assert [found[q][k] for k in range(1, 6)] == wanted
    assert set(found) == set(range(0, 700, 100))
