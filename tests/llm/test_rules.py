"""Learnt rules, URL rules, archive records and components."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.rule_classifier import fit_rules
from tessera.llm.statistics import text_statistics, with_statistics
from tessera.llm.url_rules import Rule, judge_urls, mine_rules
from tessera.llm.warc_text import derive_records, plain_text, write_records
from tessera.operators.graphs import connected_components


def test_rule_model_on_held_out_texts(spark):
    r = np.random.default_rng(1)
    rows = [(i, " ".join(("w%d" if i % 3 else "w%d##") % x for x in r.integers(0, 999, r.integers(5, 90))), int(i % 3 > 0)) for i in range(400)]
    table = with_statistics(spark.createDataFrame(rows, "doc_id bigint, text string, label int"), "text", F.col("doc_id"), F.col("label"))
    model = fit_rules(table.where("doc_id < 300"), "label")
    wrong = table.where("doc_id >= 300").where((model.score() >= 0.5).cast("int") != F.col("label")).count()
    assert wrong <= 2
    assert fit_rules(table.where("false"), "label").weights == {}


def test_statistics_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b c\na b c\n\n#",)], "text string").select(text_statistics(F.col("text")).alias("s")).select("s.*").collect()
    assert all(v == 0 for r in rows[:2] for v in r)
    assert (rows[2].n_words, rows[2].n_dup_lines, rows[2].n_repeat_words, rows[2].n_symbols) == (7, 1, 6, 1)


def test_url_verdicts(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/")]
    urls = [("http://A.bad.org/x/1", "bad.org/x/", "block"), ("http://bad.org/y", "org/", "allow"), ("http://xbad.org?q", None, "allow"),
            (None, None, "allow"), ("no scheme", None, "allow"), ("http://new.net/x/7", None, "block"), ("http://new.net/z", None, "allow")]
    known = [(f"http://s{i}.bad.org/x/{i}", "bad.org/x/", "block") for i in range(30)] + [(f"http://s{i}.fine.org/y/{i}", "org/", "allow") for i in range(30)]
    pages = spark.createDataFrame([(i, u[0], "old") for i, u in enumerate(urls + known)], "page_id bigint, url string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls + known)}


def test_archive_records_refer_to_their_source(spark, tmp_path):
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T &amp; t</title><script>x</script><p>One<p>two <a href='/l'>é</a>".encode()
    rows = [("<urn:uuid:1>", "http://a.org/", "2024-01-01T00:00:00Z", "sha1:X", page), ("<urn:uuid:2>", None, None, None, None)]
    records = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, block binary"))
    meta, text = (records.where(f"refers_to = '<urn:uuid:1>' and type = '{k}'").first() for k in ("metadata", "conversion"))
    assert text.block == "T & t\nOne\ntwo é" and text.source_digest == "sha1:X" and text.content_length == len(text.block.encode())
    assert "outlink: /l\r\n" in meta.block and "http-header: Content-Type: text/html\r\n" in meta.block
    write_records(records.coalesce(1), str(tmp_path / "warc"))
    stored = b"".join(f.read_bytes() for f in (tmp_path / "warc").glob("part-*"))
    assert stored == b"".join(f"{r.header}{r.block}\r\n\r\n".encode() for r in records.collect())


def test_a_head_without_end_hides_no_text():
    head = "<html><head><title>T</title>\n<meta name=a><script>'<p>no'</script><link rel=b>"
    assert [plain_text(head + rest) for rest in ("<body><p>One", "<p>One", "One", "</head><body>One")] == ["One"] * 4


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mined_combinations_against_all_subsets(spark):
    """Invented URLs, judged by whether they hold the tokens a, b, c and d together, or e."""
    r = np.random.default_rng(3)
    urls = [sorted({*r.choice(list("abcdefgh"), r.integers(1, 8))}) for _ in range(400)]
    verdict = ["block" if {*"abcd"} <= {*u} or "e" in u else "allow" for u in urls]
    mined = mine_rules(spark.createDataFrame(list(zip(urls, verdict)), "tokens array<string>, verdict string"), support=0.02).collect()
    rules = []
    for size in range(1, 9):
        for part in map(set, itertools.combinations("abcdefgh", size)):
            hits = [v for u, v in zip(urls, verdict) if part <= {*u}]
            n = hits.count("block")
            if n >= 0.02 * len(urls) and n >= 0.9 * len(hits):
                rules.append(part)
    alone = {x for p in rules if len(p) == 1 for x in p}
    expected = {tuple(sorted(p)) for p in rules if len(p) == 1 or not p & alone}
    assert {tuple(sorted(m.tokens)) for m in mined} == expected and ("a", "b", "c", "d") in expected
    assert all(m.key in m.tokens for m in mined)
    assert mine_rules(spark.createDataFrame([], "tokens array<string>, verdict string")).count() == 0
