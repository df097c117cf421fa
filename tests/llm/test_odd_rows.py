"""Corpus operators on rows that a test makes up: nulls, blanks, repeated rows, empty tables and extra columns."""

import itertools
import json
import math
import random

import numpy as np
import pytest

from tianguis.llm import benchmarks, jobs, licenses, lines, mixing, near_duplicates, quality, substrings, tool_calls, toxicity, urls

PASSAGE = " ".join(f"word{i}" for i in range(40))
# Extra columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, lines string, n long, size int, first int, score string"


def docs(spark, *rows):
    return spark.createDataFrame([(d, t, s, "x", 1, 2, 3, "y") for d, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return docs(spark, (1, PASSAGE, "a"), (2, PASSAGE, None), (2, PASSAGE, None), (3, None, "a"), (4, "", "b"),
                (5, " \n\t\n ", "b"), (None, PASSAGE, "b"), (6, "one", "c"), (7, "ONE", "c"), (8, "w " * 30_000, "c"))


OPERATORS = {
    "passages": substrings.remove_repeats,
    "lines": lines.remove_repeated_lines,
    "near duplicates": near_duplicates.near_duplicates,
    "licences": licenses.scan_licenses,
    "quality": quality.ledger,
    "mix": mixing.mix_sources,
    "toxicity": lambda d: toxicity.score_toxicity(d, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](docs(spark).limit(0)).count() == 0


def test_passages_of_odd_rows(odd):
    got = {(r.doc_id, r.n_words, r.n_removed) for r in substrings.remove_repeats(odd).collect()}
    assert got == {(1, 40, 0), (2, 40, 40), (3, 0, 0), (4, 0, 0), (5, 0, 0), (None, 40, 0), (6, 1, 0), (7, 1, 0),
                   (8, 30_000, 29_999)}


def test_near_duplicates_of_odd_rows(odd):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).collect()}
    assert got == {(1, 36, 1, True), (2, 36, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True),
                   (None, 36, None, True), (6, 1, 6, True), (7, 1, 6, False), (8, 1, 8, True)}


def test_chain_of_near_copies_is_one_component(spark):
    """Each text changes three more words, so that the ends are far apart."""
    texts = [" ".join(f"new{i}" if i < n else f"word{i}" for i in range(100)) for n in range(0, 60, 3)]
    rows = near_duplicates.near_duplicates(docs(spark, *[(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.component_id for r in rows} == {0}


def test_lines_of_a_longer_passage(spark):
    shared = "a\nb\nc\nd"
    rows = lines.remove_repeated_lines(docs(spark, (1, shared, "s"), (2, f"x\n{shared}\ny", "s"), (3, "\n\n\n\n", "s")))
    assert {r.doc_id: (r.text, r.n_removed) for r in rows.collect()} == {1: (shared, 0), 2: ("x\ny", 4), 3: ("\n\n\n\n", 0)}


def test_short_texts_repeat_equal_texts_only(spark):
    texts = ["one long line", "one long line\nand more", "one long line", "one long line\nand more\n", "one long line\nand more", "", "", "\n", "\n"]
    rows = lines.remove_repeated_lines(docs(spark, *[(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == {i: (t, 0) for i, t in enumerate(texts)} | {2: ("", 1), 4: ("", 2)}


def test_items_of_a_few_words_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "two words"), (2, "now three words"), (3, "a b c d e f")], "item_id int, text string")
    texts = ["here are two words, and more of them", "now three words", "two other words and a few more", "a b c d e f two words", "words"]
    found = benchmarks.find_items(docs(spark, *[(i, t, "a") for i, t in enumerate(texts)]), items)
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(0, 1, 1.0), (1, 2, 1.0), (3, 1, 1.0), (3, 3, 1.0)}


def test_short_items_inside_long_documents(spark):
    item = " ".join(f"item{i}" for i in range(12))
    long = " ".join(f"w{i}" for i in range(5_000))
    items = spark.createDataFrame([(1, item), (2, None), (3, "!"), (None, item), (4, "two words")], "item_id int, text string")
    rows = docs(spark, (1, f"{long} {item.upper()}, {long}", "a"), (2, long, "a"), (3, "Two  words!", "a"), (4, None, "a"))
    found = benchmarks.find_items(rows, items)
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(1, 1, 1.0), (3, 4, 1.0)}
    assert {r.doc_id for r in benchmarks.without_items(rows, items).collect()} == {2, 4}


def test_every_notice_of_a_text_is_found(spark):
    """Whatever other notices a text holds, and with as many other words as a notice may have."""
    notices = {label: notice for label, notice, _ in licenses.TEMPLATES}
    other = {"bsd": "redistribution and use in source and binary forms with or without changes is permitted",
             "mpl-2": "subject under some terms of the mozilla public license v 2 0"}
    rows = docs(spark, (1, f"{notices['bsd']}. {notices['gpl-3']}", "a"), (2, " - ".join(notices.values()), "a"),
                (3, f"{' '.join(other.values())} {notices['mit']}", "a"), *[(i, notices["gpl-3"], "a") for i in range(4, 8)])
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()}
    assert got == {1: "bsd,gpl-3", 2: ",".join(sorted(notices)), 3: "bsd,mit,mpl-2"} | dict.fromkeys(range(4, 8), "gpl-3")


def changed(notice, at, *put_in, left_out=0):
    words = notice.split()
    return " ".join([*words[:at], *put_in, *words[at + left_out:]])


@pytest.mark.parametrize("template", licenses.TEMPLATES, ids=lambda t: f"{t[0]}, {len(t[1].split())} words")
def test_notices_with_words_put_in_or_left_out(spark, template):
    """One word more or less, in front of the key phrase or behind it, does not hide a notice."""
    label, notice, key = template
    free = [at for at in range(1, len(notice.split())) if key in changed(notice, at, "really")]
    texts = [changed(notice, at, "really") for at in free]
    if len(notice.split()) > 8:
        texts += [t for at in range(len(notice.split())) if key in (t := changed(notice, at, left_out=1))]
    if len(notice.split()) > 30:
        texts += [changed(notice, at, "by", "all", "of", "us") for at in free]
    rows = docs(spark, *[(i, f"{'some words ' * (i % 5)}{t} and more", "a") for i, t in enumerate(texts)],
                (-1, notice.replace(key, "nothing"), "a"), (-2, " ".join(sorted(notice.split())), "a"))
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(rows, phrases={"no such phrase": "none"}).collect()}
    assert [i for i in range(len(texts)) if label not in got[i]] == []
    assert label not in got[-1]
    assert len(notice.split()) < 9 or label not in got[-2]


def test_host_reputation_blocks_bad_hosts_only(spark):
    pages = [(i, f"https://{host}.example/p/{i}") for i, host in enumerate(["bad"] * 40 + ["good"] * 40 + ["new"])]
    frame = spark.createDataFrame([*pages, (None, None), (99, "no url")], "page_id int, url string")
    outcomes = spark.createDataFrame([(i, i < 40) for i in range(80)], "page_id int, bad boolean")
    got = {r.host: r.verdict for r in urls.judge_urls(frame, outcomes, rules=[("org", "/", "block")]).collect()}
    assert got == {"bad.example": "block", "good.example": "allow", "new.example": "allow", "": "allow"}


def test_reputation_matches_a_plain_count(spark):
    """Made-up outcomes under suffixes of one and two labels, against the same sums in Python."""
    rng = random.Random(2)
    hosts = [f"h{i}.{domain}" for domain in ("a.com", "b.com", "a.co.uk", "b.co.uk", "c.org") for i in range(4)]
    known = {h: (n := rng.randint(0, 30), rng.randint(0, n) if "b." in h else 0) for h in hosts}
    frame = spark.createDataFrame([(h, n, b) for h, (n, b) in known.items()], "host string, n long, bad long")
    got = {r.host: r for r in urls.host_reputation(frame).collect()}
    n, bad = (sum(v[k] for v in known.values()) for k in (0, 1))
    mean = (bad + 1) / (n + 2)
    used = [v for v in known.values() if v[0]]
    within = n - sum(v[0] ** 2 for v in used) / n - (len(used) - 1)
    alike = ((sum(v[1] ** 2 / v[0] for v in used) - bad * bad / n) / (mean * (1 - mean)) - (len(used) - 1)) / within
    strength = min(max(1 / alike - 1, 1.0), 1000.0) if alike > 0 else 1000.0
    total = lambda end, k: sum(v[k] for h, v in known.items() if h.endswith(end))
    for host, (hn, hb) in known.items():
        domain = host.split(".", 1)[1]
        suffix = domain.split(".", 1)[1]
        above = mean
        for end in ("." + suffix, "." + domain):
            above = (total(end, 1) + strength * above) / (total(end, 0) + strength)
        assert got[host].bad_share == pytest.approx((hb + strength * above) / (hn + strength)), host
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string"), spark.createDataFrame([], "page_id int, bad boolean")).count() == 0


def test_ablation_of_a_whole_table(spark, sf0001):
    ledger = jobs.judge_quality(spark, sf0001).collect()
    got = {r.rule: (r.n_failed, r.n_only) for r in jobs.ablate_quality(spark, sf0001).collect()}
    bits = {rule: 1 << k for k, rule in enumerate(quality.RULES)}
    assert got == {rule: (sum(r.failures & bit != 0 for r in ledger), sum(r.failures == bit for r in ledger)) for rule, bit in bits.items()}


def test_ablation_counts_rules(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(rows, ["few_words", "repeated_words"]).collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (3, 2)}


@pytest.mark.parametrize("places,weights,length", [([1, 4], [2.0, 0.5], 7), ([0, 1, 2, 8], [3.0, -1.0, 0.4, 2.0], 9), ([2], [1.0], 3)])
def test_field_matches_all_labellings(places, weights, length):
    """The pass over known words only equals a sum over every labelling of the whole text."""
    model = toxicity.Model({}, -1.0, ((0.3, -0.4), (-0.2, 0.9)))
    extra, known = dict(zip(places, weights, strict=True)), set(places[::2])
    total, some, toxic = 0.0, 0.0, dict.fromkeys(places, 0.0)
    for y in itertools.product((0, 1), repeat=length):
        score = sum((model.bias + extra.get(i, 0.0)) * s for i, s in enumerate(y))
        score = math.exp(score + sum(model.transitions[a][b] for a, b in itertools.pairwise(y)))
        total += score
        some += score * any(y[i] for i in known)
        for p in places:
            toxic[p] += score * y[p]
    field = toxicity.Field(model)
    assert field.marginals(places, weights, length) == pytest.approx([toxic[p] / total for p in places])
    assert field.any_toxic(places, weights, length, known) == pytest.approx(some / total)


def test_long_gaps_between_known_words_are_exact():
    """Transitions that hold on to a state carry it over any number of words."""
    model = toxicity.Model({}, 0.0, ((6.0, 0.0), (0.0, 6.0)))
    step, places, weights = np.exp(np.array(model.transitions)), [0, 150], [3.0, 0.5]
    chain = np.exp([0.0, 3.0])
    for _ in range(149):
        chain = chain @ step
        chain /= chain.sum()
    last = chain @ step * np.exp([0.0, 0.5])
    assert toxicity.Field(model).marginals(places, weights, 151)[1] == pytest.approx(last[1] / last.sum())


def test_field_learns_toxic_words_from_labelled_texts(spark):
    """Made-up texts: the words of the later ones were seen with other endings only."""
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    text = lambda *extra: " ".join(rng.sample([*rng.choices(plain, k=60), *extra], 60 + len(extra)))
    slur = lambda ends: rng.choice(["zorgling", "blarghead", "snurfface"]) + rng.choice(ends)
    ends = [a + b for a in "abcdefgh" for b in "iou"]
    rows = [(i, text(slur(ends), slur(ends)) if i % 4 == 0 else text()) for i in range(400)]
    rows += [(i, text(slur(["dom", "ship"])) if i % 4 == 0 else text()) for i in range(400, 480)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.train(frame, labels)).filter("doc_id >= 400").collect()
    assert {r.doc_id for r in scored if r.predicted} == {i for i in range(400, 480) if i % 4 == 0}
    assert {r.text[s.start:s.end][-3:] for r in scored for s in r.spans} == {"dom", "hip"}


def test_tool_calls_are_linked_and_ordered(spark):
    """Calls and results made up for the test."""
    schema = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    call = lambda turn, name, parent=None, tool="add", arguments='{"a": 1}': (1, turn, name, parent, tool, arguments)
    calls = [call(i, f"c{i}", f"c{i - 1}" if i else None) for i in range(6)] + [
        call(7, "loop1", "loop2"), call(8, "loop2", "loop1"), call(9, "lost", "nobody"), call(10, "tool", tool="other"),
        call(11, "type", arguments='{"a": "1"}'), call(12, "json", arguments="{"), call(13, None), call(0, "c0")]
    results = [(1, 20 + i, f"c{i}", f"r{i}") for i in range(5)] + [(1, 30, "stray", "r"), (None, 1, "c0", "r")]
    again = [call(40, "c0"), call(40, "c0"), call(41, "c0", arguments='{"a": 2}')]
    rows = tool_calls.link_calls(
        spark.createDataFrame(calls + again, "conv_id long, turn int, call_id string, parent_id string, tool string, arguments string"),
        spark.createDataFrame([*results, (1, 42, "c1", "later")], "conv_id long, turn int, call_id string, content string"), schema).collect()
    repeated = [r for r in rows if r.status == "repeated_id"]
    assert sorted((r.call_id, r.turn) for r in repeated) == [("c0", 40), ("c0", 41), ("c1", 42)]
    assert "later" in next(r.json for r in repeated if r.call_id == "c1")
    rows = [r for r in rows if r.status != "repeated_id"]
    assert {r.call_id: r.status for r in rows} == {f"c{i}": "ok" for i in range(5)} | {
        "c5": "no_result", "loop1": "cycle", "loop2": "cycle", "lost": "unknown_parent", "tool": "unknown_tool",
        "type": "bad_arguments", "json": "bad_arguments", "stray": "no_call"}
    by_id = {r.call_id: r for r in rows}
    assert [by_id[f"c{i}"].step for i in range(6)] == list(range(6))
    assert by_id["c1"].json == '{"arguments":{"a":1},"id":"c1","name":"add","result":"r1"}'
    assert json.loads(by_id["json"].json)["arguments"] == "{"


@pytest.mark.parametrize("schema,value,fits", [
    ({"type": ["string", "null"]}, None, True), ({"type": ["string", "null"]}, 1, False), ({"minimum": 2}, "a", True), ({"minimum": 2}, 1, False),
    ({"minimum": 2}, None, True), ({"maximum": 2}, 2, True), ({"type": "integer"}, True, False), ({"type": "integer"}, 3.0, True), ({}, [1], True)])
def test_ordinary_schemas(schema, value, fits):
    assert (tool_calls.schema_problem(value, schema) is None) == fits


def test_empty_conversations_and_very_long_arguments(spark):
    columns = "conv_id long, turn int, call_id string, parent_id string, tool string, arguments string"
    results = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string")
    assert tool_calls.link_calls(spark.createDataFrame([], columns), results, {}).count() == 0
    long = json.dumps({"a": "x" * 500_000})
    row = tool_calls.link_calls(spark.createDataFrame([(1, 1, "c", None, "t", long)], columns), results, {"t": {}}).first()
    assert (row.status, json.loads(row.json)["arguments"]) == ("no_result", json.loads(long))


def test_toxic_spans_behind_letters_that_grow_in_lower_case():
    model = toxicity.Model({"foo ": (9.0, 0.0, 0.0)}, -4.0, ((0.0, 0.0), (0.0, 0.0)))
    text = "İiİ İ x Foo y"
    _, spans = toxicity.tag_text(text, toxicity.Field(model), toxicity.WordWeights(model))
    assert [text[a:b] for a, b in spans] == ["Foo"]
