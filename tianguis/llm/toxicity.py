"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Documents are labelled, words are not.  The words that explain the toxic documents are found
first: whole words and word beginnings that hardly occur in clean documents, chosen one after
the other by how many toxic documents they explain that earlier ones do not.  In toxic documents
they label the words from which the field is trained.

The field has two states, neutral and toxic.  It learns three weights for each of these features:
for the word that has it, for the word after it and for the word before it.  Words without a known
feature near them all weigh the same, so a run of them is a power of one 2x2 matrix.  The
forward-backward pass over a whole text therefore steps from one known word to the next, however
long the text is, and its marginals are exact.  A document's score is the probability that at least
one of its known words is toxic.

Training uses at most ``MOST_DOCUMENTS`` labelled documents, chosen by a hash of their id, and at most
``MOST_PIECES`` pieces of their texts; every document is scored.  Null and empty texts score 0.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.session import stored

MOST_DOCUMENTS = 20_000
MOST_PIECES = 6_000  # pieces of 40 words that the field is fitted to
BEGINNINGS = (4, 5, 6)  # lengths of word beginnings that count as features
WORD = re.compile(r"\w+")
PIECE = 40


def lowered(text: str) -> str:
    """``text`` in lower case, with every character at its old place (``İ`` alone would become two)."""
    return text.replace("İ", "I").lower()


def features(word: str) -> list[str]:
    """The whole word, marked by a final blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass(frozen=True)
class Model:
    """What the field has learned for the toxic state.

    ``weights`` has for each known feature what it adds to its own word, to the next and to the one before.
    """

    weights: dict[str, tuple[float, float, float]]
    bias: float
    transitions: tuple[tuple[float, float], tuple[float, float]]


class WordWeights(dict):
    """The three weights of each word under a model, or None for a word without a known feature."""

    def __init__(self, model: Model):
        super().__init__()
        self.known = model.weights

    def __missing__(self, word: str) -> tuple[float, ...] | None:
        if len(self) > 1_000_000:
            self.clear()
        found = [self.known[f] for f in features(word) if f in self.known]
        self[word] = value = tuple(map(sum, zip(*found, strict=True))) if found else None
        return value


class Field:
    """Exact sums over all labellings of a text of which only some words have weights."""

    def __init__(self, model: Model):
        self.start = np.exp([0.0, model.bias])
        self.step = np.exp(np.array(model.transitions))
        self.squares = [self._scaled(self.step * self.start)]
        self.runs: dict[int, tuple[np.ndarray, float]] = {}

    @staticmethod
    def _scaled(x: np.ndarray, log: float = 0.0) -> tuple[np.ndarray, float]:
        """``x`` divided by its sum, and ``log`` plus the logarithm of that sum."""
        total = x.sum()
        return x / total, log + float(np.log(total))

    def run(self, n: int) -> tuple[np.ndarray, float]:
        """Transitions over ``n`` words without weights, and the logarithm of their scale."""
        if n not in self.runs:
            if len(self.runs) > 100_000:
                self.runs.clear()
            out, log = np.eye(2), 0.0
            for bit in range(n.bit_length()):
                if bit == len(self.squares):
                    half, scale = self.squares[-1]
                    self.squares.append(self._scaled(half @ half, 2 * scale))
                if n >> bit & 1:
                    out, log = self._scaled(out @ self.squares[bit][0], log + self.squares[bit][1])
            self.runs[n] = out, log
        return self.runs[n]

    def forward(self, places: list[int], gains: list[np.ndarray], length: int) -> tuple[list[np.ndarray], float]:
        """The state after each of ``places``, up to scale, and the logarithm of the sum over all labellings."""
        ahead, before, log = [], -1, 0.0
        for at, gain in zip(places, gains, strict=True):
            if before >= 0 or at:
                run, scale = self.run(at - before - 1 if before >= 0 else at - 1)
                state = (ahead[-1] if ahead else self.start) @ run @ self.step * gain
            else:
                state, scale = gain, 0.0
            state, log = self._scaled(state, log + scale)
            ahead.append(state)
            before = at
        run, scale = self.run(length - places[-1] - 1)
        return ahead, log + scale + float(np.log((ahead[-1] @ run).sum()))

    def gains(self, weights: list[float]) -> list[np.ndarray]:
        return [self.start * np.exp([0.0, w]) for w in weights]

    def marginals(self, places: list[int], weights: list[float], length: int) -> list[float]:
        """Probability of the toxic state at the ``places`` of a text of ``length`` words that have ``weights``."""
        gains = self.gains(weights)
        ahead, _ = self.forward(places, gains, length)
        out, state = [], self.run(length - places[-1] - 1)[0].sum(axis=1)
        for k in range(len(places) - 1, -1, -1):
            both = ahead[k] * state
            out.append(float(both[1] / both.sum()))
            if k:
                state = self.run(places[k] - places[k - 1] - 1)[0] @ self.step @ (gains[k] * state)
                state = state / state.sum()
        return out[::-1]

    def any_toxic(self, places: list[int], weights: list[float], length: int, among: set[int]) -> float:
        """Probability that at least one of the places ``among`` is toxic."""
        gains = self.gains(weights)
        neutral = [g * [1.0, 0.0] if at in among else g for at, g in zip(places, gains, strict=True)]
        return -float(np.expm1(min(self.forward(places, neutral, length)[1] - self.forward(places, gains, length)[1], 0.0)))


def train_field(lines: list[tuple[int, list[int], list[int], int]], prior: np.ndarray, steps: int = 150,
                rate: float = 0.1) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights (three for each feature), bias and transitions that make the labelled lines likeliest.

    A line has a length, places with the features at them, and whether its text is toxic; then the words
    with features are.  ``prior`` has the weight from which that of each feature's own word starts, and to
    which it is drawn where there is little evidence.  All lines move through the forward-backward pass together.
    """
    longest, k = max(line[0] for line in lines), len(prior)
    n = len(lines)
    real = np.arange(longest)[:, None] < np.array([line[0] for line in lines])[None, :]
    t = np.concatenate([np.array(line[1], np.int64) for line in lines])
    f = np.concatenate([np.array(line[2], np.int64) for line in lines])
    j = np.repeat(np.arange(n), [len(line[1]) for line in lines])
    y = np.zeros((longest, n), int)
    y[t, j] = np.array([line[3] for line in lines])[j]
    # Every feature acts on its own word, the next and the one before.
    reach = []
    for kind, shift in enumerate((0, 1, -1)):
        at = t + shift
        inside = (at >= 0) & (at < longest)
        inside[inside] = real[at[inside], j[inside]]
        reach.append((at[inside] * n + j[inside], f[inside] + kind * k))
    cell, weight = (np.concatenate(part) for part in zip(*reach, strict=True))

    start = np.concatenate([[-2.0, 0, 0, 0, 0], prior, np.zeros(2 * k)])
    theta = start.copy()
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, steps + 1):
        move = np.exp(theta[1:5].reshape(2, 2))
        x = theta[0] + np.bincount(cell, theta[5:][weight], longest * n).reshape(longest, n)
        emit = np.exp(np.clip(np.stack([np.zeros_like(x), x], axis=-1), -30, 30))
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(-1, keepdims=True)
        for i in range(1, longest):
            nxt = (ahead[i - 1] @ move) * emit[i]
            nxt /= nxt.sum(-1, keepdims=True)
            ahead[i] = np.where(real[i][:, None], nxt, ahead[i - 1])
        grad, miss = np.zeros_like(theta), np.zeros((longest, n))
        for i in range(longest - 1, -1, -1):
            here = ahead[i] * behind[i]
            miss[i] = (y[i] - here[:, 1] / here.sum(-1)) * real[i]
            if i:
                after = emit[i] * behind[i]
                pair = ahead[i - 1][:, :, None] * move[None] * after[:, None, :]
                pair /= pair.sum((1, 2), keepdims=True)
                seen = np.zeros_like(pair)
                seen[np.arange(n), y[i - 1], y[i]] = 1
                grad[1:5] += ((seen - pair) * real[i][:, None, None]).sum(0).ravel()
                back = after @ move.T
                back /= back.sum(-1, keepdims=True)
                behind[i - 1] = np.where(real[i][:, None], back, 1.0)
        grad[0] = miss.sum()
        grad[5:] = np.bincount(weight, miss.ravel()[cell], 3 * k)
        grad -= theta - start
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        theta = theta + rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return theta[5:].reshape(3, k).T, float(theta[0]), theta[1:5].reshape(2, 2)


def _count_features(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                words = set(WORD.findall(lowered(text.as_py() or "")))
                counts[toxic.as_py()].update({f for w in words for f in features(w)})
            names = sorted(counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([counts[1][f] for f in names], pa.int64()),
                 pa.array([counts[0][f] for f in names], pa.int64())], ["feature", "toxic", "clean"])
            rest = sorted(counts[0].keys() - counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()),
                 pa.array([counts[0][f] for f in rest], pa.int64())], ["feature", "toxic", "clean"])

    return labelled.mapInArrow(count, "feature string, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def explaining_features(held: dict[int, set[str]], least: float = 2.0) -> list[str]:
    """Features in the order in which they explain toxic documents.

    ``held`` has the candidate features of each document.  A document that was explained before
    counts a third as much each time, so a few independent features are found for each.  Among
    equals the longest wins.
    """
    where = defaultdict(list)
    for doc, names in held.items():
        for name in names:
            where[name].append(doc)
    value = dict.fromkeys(held, 1.0)
    gains = {name: float(len(docs)) for name, docs in where.items()}
    chosen = []
    while gains:
        best = max(gains, key=lambda f: (round(gains[f], 6), len(f), f))
        if gains.pop(best) < least:
            break
        chosen.append(best)
        for doc in where[best]:
            lost, value[doc] = value[doc] * 2 / 3, value[doc] / 3
            for name in held[doc]:
                if name in gains:
                    gains[name] -= lost
    return chosen


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_DOCUMENTS, most_pieces: int = MOST_PIECES,
          seed: int = 17) -> Model | None:
    """Fit a model to at most ``most`` of the ``labels`` (doc_id, toxic 0 or 1); None if there is nothing to learn.

    Equal texts count once.  The field itself is fitted to at most ``most_pieces`` pieces of texts that hold
    known features.  Both limits bound what comes to the driver.
    """
    chosen = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    sample = stored(docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .dropDuplicates(["text"]).select("text", "toxic"), "labelled")
    toxic, clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic:
        return None
    rarely = F.col("clean") / max(clean, 1) <= 0.02 * F.col("toxic") / toxic
    score = {r["feature"]: float(np.log((r["toxic"] + 0.5) / (toxic + 1)) - np.log((r["clean"] + 0.5) / (clean + 1)))
             for r in _count_features(sample).filter((F.col("toxic") >= 2) & rarely).collect()}

    def candidates_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted({f for w in set(WORD.findall(lowered(t.as_py()))) for f in features(w) if f in score})
                    for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], ["held"])

    held = sample.filter("toxic = 1").select("text").mapInArrow(candidates_in, "held array<string>").collect()
    lexicon = explaining_features({k: set(r["held"]) for k, r in enumerate(held)})
    if not lexicon:
        return None
    number = {f: k for k, f in enumerate(lexicon)}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces of every text that hold known features: length, places and features at them."""
        for batch in batches:
            found = []
            for text, label in zip(batch.column("text"), batch.column("toxic"), strict=True):
                words = WORD.findall(lowered(text.as_py()))
                for start in range(0, len(words), PIECE):
                    part = words[start:start + PIECE]
                    hits = [(i, number[f]) for i, w in enumerate(part) for f in features(w) if f in number]
                    if hits:
                        found.append((" ".join(part), len(part), [i for i, _ in hits], [k for _, k in hits], label.as_py()))
            columns = zip(*found, strict=True) if found else [[]] * 5
            types = [pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["piece", "length", "places", "features", "toxic"])

    cut = sample.mapInArrow(pieces, "piece string, length int, places array<int>, features array<int>, toxic int")
    lines = cut.orderBy(F.xxhash64("piece", F.lit(seed)), "piece", "toxic").limit(most_pieces).drop("piece").collect()
    weights, bias, moves = train_field([tuple(r) for r in lines], np.array([score[f] for f in lexicon]))
    return Model({f: tuple(w) for f, w in zip(lexicon, weights.tolist(), strict=True)}, bias, tuple(map(tuple, moves.tolist())))


def tag_text(text: str, field: Field, weigh: WordWeights) -> tuple[float, list[tuple[int, int]]]:
    """Score of a text and the character offsets of its toxic words, neighbours joined."""
    words = WORD.findall(lowered(text))
    known = {i: found for i, w in enumerate(words) if (found := weigh[w]) is not None}
    if not known:
        return 0.0, []
    extra: dict[int, float] = defaultdict(float)
    for i, found in known.items():
        for at, weight in zip((i, i + 1, i - 1), found, strict=True):
            if 0 <= at < len(words):
                extra[at] += weight
    places = sorted(extra)
    weights = [extra[i] for i in places]
    toxic = field.marginals(places, weights, len(words))
    tagged = {i for i, p in zip(places, toxic, strict=True) if p >= 0.5 and i in known}
    spans, last = [], -2
    for i, m in enumerate(WORD.finditer(text)) if tagged else ():
        if i in tagged:
            if i == last + 1:
                spans[-1] = (spans[-1][0], m.end())
            else:
                spans.append(m.span())
            last = i
    return min(max(field.any_toxic(places, weights, len(words), set(known)), 0.0), 1.0), spans


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``spans`` of toxic characters."""
    docs = docs.drop("score", "predicted", "spans")
    text_at = docs.columns.index("text")
    known = model or Model({}, 0.0, ((0.0, 0.0), (0.0, 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh, field = WordWeights(known), Field(known)
        for batch in batches:
            found = [tag_text(t.as_py() or "", field, weigh) for t in batch.column(text_at)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in found],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            scores = pa.array([s for s, _ in found], pa.float64())
            predicted = pa.array([int(s >= 0.5) for s, _ in found], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, predicted, spans],
                                             [*batch.schema.names, "score", "predicted", "spans"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double, predicted int, spans array<struct<start: int, end: int>>")
