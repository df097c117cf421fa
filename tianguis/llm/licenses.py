"""Find licence notices in texts by their rarest words.

Every template is a notice, a single sentence or a whole file header, with a key phrase that must be
present.  The words of all templates are counted over the whole corpus, by documents.  A small index
leads from the rarest words of each template to their places in it.  Wherever a text has one of these
words, it names the templates that are indexed under it and, from the place of the word in both, where
the notice would start.  Words that were put in or left out move the rest of a notice, so starts may
differ by a few words, its drift.  Starts with a neighbour that near are compared word by word.  A
template counts when most of its words stand within the drift of their place, and so does its key
phrase.  Each template is indexed under so many words that a notice with most of its words cannot be
missed, whatever else the text holds.

Besides, plain phrases label a text wherever their words stand consecutively.  Null and empty
texts have no words and no labels.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.jsonvals import fence
from tianguis.llm.words import lower_ascii

# Phrases that always label a text.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, notice and key phrase.
TEMPLATES = [
    ("mit", "released under the MIT License", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    ("apache-2", "licensed under the Apache License, Version 2.0", "Apache License"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software "
     "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
     "either express or implied.", "www.apache.org/licenses"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "CC BY-SA"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    ("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "version 3 of the License"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2", "GNU General Public License, version 2"),
    ("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "version 2 of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
]

COVERAGE = 0.8  # of a template's words that must stand near their place
MOST_DRIFT = 5  # words by which a place may be off; short notices allow one word for every six they have

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_words(notice: str) -> list[str]:
    """Words of a notice, cut as those of the texts are."""
    lower = re.sub("[A-Z]+", lambda run: run[0].lower(), notice)
    return [w for w in re.split(SEPARATORS, lower) if w]


def drift(notice: list[str]) -> int:
    return max(1, min(MOST_DRIFT, len(notice) // 6))


def _stands_at(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether ``phrase`` stands in ``words`` from ``start`` on; false where it would leave them."""
    same = F.lit(True)
    for k, word in enumerate(phrase):
        same = same & F.coalesce(F.get(words, start + k) == word, F.lit(False))
    return same


def document_frequency(worded: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary occurs; one row per licence word comes back."""
    known = F.array(*map(F.lit, vocabulary))
    rows = worded.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in rows}


def rarest_places(notice: list[str], seen: dict[str, int]) -> list[int]:
    """Places of the rarest words of a notice: two more than the words that it may lack."""
    lacking = int((1 - COVERAGE) * len(notice) + 1e-9)
    return sorted(range(len(notice)), key=lambda k: (seen.get(notice[k], 0), notice[k], k))[:lacking + 2]


def _near(words: Column, place: Column, off: Column, length: Column | int = 1) -> Column:
    """The words from ``off`` before ``place`` to ``off`` behind a run of ``length`` words that starts there."""
    first = F.greatest(place - off, F.lit(0))
    return F.slice(words, first + 1, F.greatest(place + off + length - first, F.lit(0)))


def _notice_at(words: Column, notices: Column, start: Column) -> Column:
    """Label of the notice that ``start`` names, and the share of its words near their place; 0 without its key phrase."""
    notice = F.get(notices, start["template"])
    held = F.size(F.filter(notice["words"], lambda w, k: F.array_contains(_near(words, start["at"] + k, notice["drift"]), w)))
    around = _near(words, start["at"] + notice["key_at"], notice["drift"], F.size(notice["key"]))
    has_key = F.exists(F.transform(around, lambda _, i: F.slice(around, i + 1, F.size(notice["key"]))), lambda run: run == notice["key"])
    return F.struct(notice["label"].alias("label"), F.when(has_key, held / F.size(notice["words"])).otherwise(0.0).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Per document: word count, places and labels of the phrases, all labels and a score.

    ``score`` is the best share of a template's words near their place, and 1 where a phrase stands.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    # Fences keep Spark from computing an array anew for every element that a later step looks at.
    worded = fence(docs.select("doc_id", F.array_remove(F.split(lower_ascii(F.coalesce("text", F.lit(""))), SEPARATORS), "").alias("words")))

    texts = [(label, notice_words(notice), notice_words(key)) for label, notice, key in templates]
    seen = document_frequency(worded, sorted({w for _, notice, _ in texts for w in notice}))
    index: dict[str, list[tuple[int, int]]] = {}
    for t, (_, notice, _) in enumerate(texts):
        for at in rarest_places(notice, seen):
            index.setdefault(notice[at], []).append((t, at))

    # Indexed words of a text with their places; phrases are tried where their first word stands.
    listed = sorted({*index, *(p.split()[0] for p in phrases)})
    hits = fence(worded.withColumn("hits", F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(listed), F.struct(w.alias("word"), i.alias("at")))),
        lambda h: h.isNotNull())))
    hits = hits.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.size("hits") > 0, F.col("words")).alias("words"), "hits")

    def places(phrase: str) -> Column:
        tokens = phrase.split()
        return F.transform(F.filter("hits", lambda h: (h["word"] == tokens[0]) & _stands_at(F.col("words"), h["at"], tokens)),
                           lambda h: F.struct(h["at"].alias("at"), F.lit(phrases[phrase]).alias("label")))

    place = lambda template, at: F.struct(F.lit(template).alias("template"), F.lit(at).alias("at"))
    postings = F.create_map(*[x for w, named in index.items() for x in (F.lit(w), F.array(*[place(*n) for n in named]))])
    found = fence(hits.withColumn("base", F.concat(*map(places, phrases))))
    starts = F.array_sort(F.flatten(F.transform(
        F.filter("hits", lambda h: h["word"].isin(list(index))),
        lambda h: F.transform(postings[h["word"]], lambda p: F.struct(p["template"].alias("template"), (h["at"] - p["at"]).alias("at"))))))
    found = fence(found.withColumn("starts", starts))

    def close(one: Column, other: Column) -> Column:
        return F.coalesce((one["template"] == other["template"]) & (F.abs(one["at"] - other["at"]) <= MOST_DRIFT), F.lit(False))

    agreed = F.array_distinct(F.filter("starts", lambda s, i: close(s, F.get("starts", i - 1)) | close(s, F.get("starts", i + 1))))
    found = fence(found.withColumn("agreed", agreed))
    notices = F.array(*[F.struct(
        F.lit(label).alias("label"), F.array(*map(F.lit, notice)).alias("words"), F.array(*map(F.lit, key)).alias("key"),
        F.lit(_index(notice, key)).alias("key_at"), F.lit(drift(notice)).alias("drift")) for label, notice, key in texts])
    judged = fence(found.withColumn("notices", F.filter(
        F.transform("agreed", lambda s: _notice_at(F.col("words"), notices, s)), lambda n: n["share"] >= COVERAGE)))
    base = F.array_sort(F.array_distinct(F.col("base.label")))
    every = F.array_sort(F.array_union(F.col("base.label"), F.col("notices.label")))
    return judged.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def _index(notice: list[str], key: list[str]) -> int:
    return next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
