"""Operators on pages and vectors against brute force. The pages are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from signalmart.llm.nearest import nearest
from signalmart.llm.url_filters import FILTER_RULES, judge_urls
from signalmart.llm.warc import read_archive, read_record, write_archive


def test_archives_round_trip(spark):
    big = "<p>größer</p>" * 200
    pages = [(1, "http://a.org/x y\r\nz", big), (2, None, big), (3, "http://a.org", "small"), (4, "http://b.org", "small"), (5, "", None), (6, "http://c.org", "\r\n\r\n" + big)]
    index = write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    got = {r.page_id: tuple(r)[1:5] for r in read_archive(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        kind = ("revisit", 2) if page_id == 1 else ("response", None)
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    for entry in index.collect():
        headers, payload = read_record(entry)
        assert headers["WARC-Record-ID"] == f"<urn:page:{entry.page_id}>"
        assert payload == (b"" if entry.page_id == 1 else (dict((p[0], p[2]) for p in pages)[entry.page_id] or "").encode())
    place = ["page_id", "bundle", "frame", "record_offset", "record_bytes"]
    assert sorted(read_archive(index).select(place).collect()) == sorted(index.select(place).collect())
    assert read_archive(write_archive(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


@pytest.mark.parametrize("filter_rules", [FILTER_RULES, 0])
def test_url_rules(spark, filter_rules):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    rules += [(f"site{i}.net", "/", "block" if i % 2 else "allow") for i in range(300)]
    urls = [None, "no scheme", "http://Example.ORG/es/1?q", "http://example.org", "https://www.example.org/fr#x", "http://badexample.org/es/", "http://x.com/de/", "http://x.com/DE/", "http://com/de/a://b", "://"]
    urls += [f"http://a.site{i}.net/p{i}" for i in range(600)]
    urls += ["http://" + "a." * 50_000 + "example.org/es/1", "http://" + "." * 50_000, "http://x.org./", urls[2]]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"), filter_rules=filter_rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert tuple(got[i]) == (i, host, path, rule, verdict)
    assert judge_urls(df, spark.createDataFrame([], "host string, path string, verdict string")).where("verdict = 'block'").count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16)).tolist()
    vectors[3] = vectors[7]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest(df, df.where("vec_id % 20 = 0 OR vec_id > 599 OR vec_id = 3")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for q in {r.query_id for r in found}:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        score = unit @ unit[q]
        score[q] = -2
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:5].tolist()))
        total += 5
    assert hits / total >= 0.9 and {r.query_id for r in found} == {*range(0, 600, 20), 3}
    assert next(r for r in found if r.query_id == 3 and r.rank == 1).vec_id == 7
    assert nearest(df.limit(0), df.limit(0)).count() == 0
