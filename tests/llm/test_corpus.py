"""Corpus operators against plain Python versions, over the generated tables and their odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tianguis.llm import jobs, licenses
from tianguis.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def test_repeated_passages(spark, folder, docs):
    want = brute.substrings(docs)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.remove_repeated_passages(spark, folder).collect()}
    assert got == want
    assert any(n for _, n, _ in want.values())


def test_repeated_lines(spark, folder, docs):
    got = {r.doc_id: r.text for r in jobs.remove_repeated_lines(spark, folder).collect()}
    assert got == brute.lines(docs)


def test_near_duplicates(spark, folder, docs):
    want = brute.near_duplicates(docs)
    rows = jobs.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert any(d != c for d, (_, c) in want.items())


def test_licence_phrases(spark, folder, docs):
    texts = dict(docs)
    for r in jobs.scan_licenses(spark, folder).collect():
        n, places, labels = brute.licence_phrases(texts[r.doc_id], licenses.PHRASES)
        ends = (places[0], places[-1]) if places else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (n, len(places), *ends, labels)
        assert set(labels.split(",")) - {""} <= set(r.labels.split(","))
        assert ("gpl-3" in r.labels) == ("GNU General Public License, version 3" in (texts[r.doc_id] or ""))
        assert 0 <= r.score <= 1


def test_quality_measures(spark, folder, docs):
    texts = dict(docs)
    for r in jobs.judge_quality(spark, folder).collect():
        want = brute.quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_benchmark_items(spark, folder, docs):
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    got = {(r.doc_id, r.item_id): r.containment for r in jobs.find_benchmark_items(spark, folder).collect()}
    assert got == pytest.approx(brute.contained(docs, [i for i in items if i[0] is not None]))
    assert got


def test_mix_takes_its_targets(spark, folder, docs):
    rows = jobs.mix_sources(spark, folder).collect()
    sizes = {d: len(brute.WORD.findall(t or "")) for d, t in docs}
    assert {r.doc_id: r.size for r in rows} == sizes
    of = {}
    for r in rows:
        of.setdefault(r.source, []).append(r)
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    names = sorted((s for s in of if s is not None), key=lambda s: s.encode()) + [None] * (None in of)
    total, limits = sum(sizes.values()), {s: 3 * sum(r.size for r in of[s]) for s in of}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in fixed}
        share = {s: (total - sum(fixed.values())) * w / sum(left.values()) for s, w in left.items()}
        above = {s: limits[s] for s in left if share[s] > limits[s]}
        if not above:
            break
        fixed |= above
    for s, group in of.items():
        target = (fixed | share)[s]
        assert group[0].target == pytest.approx(target)
        assert group[0].source_size == sum(r.size for r in group)
        assert abs(sum(r.taken for r in group) - target) <= max(r.size for r in group) / 2 + 1
    again = {r.doc_id: r.taken for r in jobs.mix_sources(spark, folder).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_urls(spark, folder):
    pages = {r.page_id: r.url for r in read_table(spark, folder, "pages").select("page_id", "url").collect()}
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for r in jobs.judge_urls(spark, folder).collect():
        rest = (pages[r.page_id] or "").partition("://")[2]
        at = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:at].translate(brute.LOWER), rest[at:].partition("#")[0].partition("?")[0]
        fits = [k for k in rules if path.startswith("/" + k.partition("/")[2])
                and (host == k.partition("/")[0] or host.endswith("." + k.partition("/")[0]))]
        want = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, want)
        assert r.verdict == rules[want] if want else r.verdict in ("allow", "block")


def test_toxicity_on_held_out_documents(spark, folder):
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, folder)
    assert rows.count() == read_table(spark, folder, "documents").count()
    known = rows.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"), F.count("*").alias("n"))
    share = {r["toxic"]: r["share"] for r in known.collect() if r["toxic"] is not None}
    assert share[0] <= 0.02
    assert share.get(1, 1.0) >= 0.6  # the smaller table has six toxic documents held out
    assert rows.filter("score is null or score < 0 or score > 1 or predicted <> cast(score >= 0.5 as int)").isEmpty()
