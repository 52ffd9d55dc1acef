"""Toxicity scores from a small recurrent network over words and their characters.

Every word enters with what its spelling says: how much more often toxic texts use the word, and
its character sequences, than other texts do. A gated recurrent network reads each window of words
in both directions, attention weighs the steps, and a text scores as high as its worst window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import fields, in_arrow
from kestrel.llm.fingerprints import LOWER, Hasher, byte_symbols, mix, row_groups, text_buffers, words

#: Words of a window, and words from one window's start to the next.
WINDOW, STEP = 24, 16

#: Lengths of the character sequences; each word is marked at both ends.
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
HIDDEN = 8
FEATURES = 1 + 2 * len(GRAMS)

#: White space and ASCII signs stand between words; digits, letters and all other characters make them.
_BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


@dataclass
class Spelling:
    """The distinct words of some texts: the bucket of each, and of its character sequences by length."""

    first: np.ndarray  # each text's first word, and the number of words last
    word: np.ndarray  # for each word its number among the distinct ones
    buckets: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]  # buckets end to end, and each word's offsets


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def spell(data: np.ndarray, offsets: np.ndarray) -> Spelling:
    data = LOWER[data]
    found = words(data, offsets, _BETWEEN)
    hashes, once, word = np.unique(mix(Hasher(byte_symbols(data))(found.start, found.stop)), return_index=True, return_inverse=True)
    start, sizes = found.start[once], found.stop[once] - found.start[once]
    ends = np.cumsum(sizes + 2)
    marked = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    marked[np.repeat(ends - sizes - 1, sizes) + at] = data[np.repeat(start, sizes) + at]
    hashed, grams = Hasher(byte_symbols(marked, 1)), []
    for length in GRAMS:
        count = np.maximum(sizes + 3 - length, 1)
        stops = np.cumsum(count)
        begin = np.repeat(ends - sizes - 2, count) + np.arange(count.sum()) - np.repeat(stops - count, count)
        codes = mix(hashed(begin, np.minimum(begin + length, np.repeat(ends, count))) + np.uint64(length))
        grams.append(((codes % np.uint64(BUCKETS)).astype(np.int64), np.append(0, stops)))
    return Spelling(found.first, word, (hashes % np.uint64(BUCKETS)).astype(np.int64), grams)


@dataclass
class Part:
    """Some labelled texts, end to end."""

    data: np.ndarray
    offsets: np.ndarray
    toxic: np.ndarray


def _parts(sample: list) -> list[Part]:
    """Rows (text, toxic) in parts of bounded size."""
    data, offsets = text_buffers(pa.array([row.text for row in sample], pa.large_string()))
    toxic = np.array([row.toxic for row in sample], np.int64)
    return [Part(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], toxic[lo:hi]) for lo, hi in row_groups(offsets, 1 << 19)]


class WordInputs:
    """How much more often toxic texts hold a word or character sequence, as the log of a ratio."""

    def __init__(self, parts: list[Part]):
        counts = np.zeros((2, 1 + len(GRAMS), BUCKETS), np.int64)  # of other and of toxic texts
        for part in parts:
            spelling = spell(part.data, part.offsets)
            distinct = max(len(spelling.buckets), 1)
            pairs = _distinct(np.repeat(np.arange(len(part.toxic)), np.diff(spelling.first)) * distinct + spelling.word)
            row, word = pairs // distinct, pairs % distinct
            self._count(counts[:, 0], row, spelling.buckets[word], part.toxic)
            for k, (codes, offsets) in enumerate(spelling.grams, 1):
                sizes = np.diff(offsets)[word]
                at = np.repeat(offsets[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                self._count(counts[:, k], np.repeat(row, sizes), codes[at], part.toxic)
        toxic = np.concatenate([part.toxic for part in parts]) if parts else np.zeros(1)
        share = min(max(toxic.mean(), 0.01), 0.99)
        self.tables = (np.log(counts[1] / share + 2) - np.log(counts[0] / (1 - share) + 2)).astype(np.float32)

    @staticmethod
    def _count(counts: np.ndarray, row: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> None:
        once = _distinct(row * BUCKETS + bucket)
        for kind in (0, 1):
            counts[kind] += np.bincount(once[toxic[once // BUCKETS] == kind] % BUCKETS, minlength=BUCKETS)

    def __call__(self, spelling: Spelling) -> np.ndarray:
        """A row of features for each distinct word."""
        out = np.zeros((len(spelling.buckets), FEATURES), np.float32)
        out[:, 0] = self.tables[0][spelling.buckets]
        for k, (codes, offsets) in enumerate(spelling.grams):
            if len(codes):
                odds = self.tables[k + 1][codes]
                out[:, 2 * k + 1] = np.maximum.reduceat(odds, offsets[:-1])
                out[:, 2 * k + 2] = np.add.reduceat(odds, offsets[:-1]) / np.diff(offsets)
        return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows: each one's text, and the words at its steps (-1 after a text's end)."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    at = start[:, None] + np.arange(WINDOW)
    return text, np.where(at < sizes[text][:, None], at + first[text][:, None], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A bidirectional gated recurrent network with attention pooling, and its training."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {"pool": np.zeros(2 * HIDDEN), "out": rng.normal(size=2 * HIDDEN) * 0.3, "bias": np.zeros(1)}
        for side in "fb":
            self.weights |= {f"{side}x": rng.normal(size=(FEATURES, 3 * HIDDEN)) * 0.3, f"{side}b": np.zeros(3 * HIDDEN),
                             f"{side}h": rng.normal(size=(HIDDEN, 3 * HIDDEN)) * 0.3}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _read(self, side: str, gates: np.ndarray, steps: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step; gates has the input's part for each distinct word, the last row for none."""
        w, h = self.weights[f"{side}h"], np.zeros((len(steps), HIDDEN), np.float32)
        states = np.zeros((WINDOW, len(steps), HIDDEN), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            given, there = gates[steps[:, t]], (steps[:, t] >= 0)[:, None]
            both = _sigmoid(given[:, :2 * HIDDEN] + h @ w[:, :2 * HIDDEN])
            update, reset = both[:, :HIDDEN] * there, both[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + (reset * h) @ w[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, update, reset, new, there))
            h = h + update * (new - h)
            states[t] = h
        return states

    def forward(self, inputs: np.ndarray, steps: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The log-odds of each window; inputs has the features of distinct words, steps their numbers or -1."""
        w, states = self.weights, []
        for side in "fb":
            gates = np.vstack([inputs @ w[f"{side}x"] + w[f"{side}b"], np.zeros((1, 3 * HIDDEN), np.float32)])
            states.append(self._read(side, gates, steps, None if keep is None else keep.setdefault(side, [])))
        states = np.concatenate(states, axis=2)
        weight = np.where(steps.T >= 0, states @ w["pool"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, inputs: np.ndarray, steps: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through time."""
        w, keep = self.weights, {}
        error = (_sigmoid(self.forward(inputs, steps, keep)) - target)[:, None] / len(target)
        states, weight = keep["states"], keep["weight"]
        pooled = error * w["out"]
        into = np.einsum("tnh,nh->tn", states, pooled)
        score = weight * (into - (weight * into).sum(axis=0))
        grads = {"out": (keep["pooled"] * error).sum(axis=0), "bias": error.sum(axis=0), "pool": np.einsum("tn,tnh->h", score, states)}
        into_states = weight[:, :, None] * pooled + score[:, :, None] * w["pool"]
        for k, side in enumerate("fb"):
            u, later = w[f"{side}h"], np.zeros((len(target), HIDDEN), np.float32)
            grads |= {f"{side}{name}": np.zeros_like(w[f"{side}{name}"]) for name in "xbh"}
            for t, h, update, reset, new, there in reversed(keep[side]):
                later = later + into_states[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                of_new = later * update * (1 - new ** 2)
                of_reset_h = of_new @ u[:, 2 * HIDDEN:].T
                of_update = later * (new - h) * update * (1 - update) * there
                of_reset = of_reset_h * h * reset * (1 - reset)
                both = np.hstack([of_update, of_reset])
                grads[f"{side}h"][:, :2 * HIDDEN] += h.T @ both
                grads[f"{side}h"][:, 2 * HIDDEN:] += (reset * h).T @ of_new
                given = np.hstack([both, of_new])
                grads[f"{side}x"] += inputs[steps[:, t]].T @ (given * there)
                grads[f"{side}b"] += (given * there).sum(axis=0)
                later = later * (1 - update) + of_reset_h * reset + both @ u[:, :2 * HIDDEN].T
        return grads

    def train(self, inputs: np.ndarray, steps: np.ndarray, target: np.ndarray, updates: int, rng: np.random.Generator) -> None:
        """Adam over random batches with as many toxic as other windows."""
        kinds = [np.flatnonzero(target == kind) for kind in (0, 1)]
        mean, square = ({name: np.zeros_like(value) for name, value in self.weights.items()} for _ in range(2))
        for update in range(1, updates + 1):
            batch = np.concatenate([rng.choice(kind, 128) for kind in kinds])
            used, own = np.unique(np.append(-1, steps[batch]), return_inverse=True)  # the words of this batch only
            for name, grad in self.gradients(inputs[used[1:]], own[1:].reshape(-1, WINDOW) - 1, target[batch]).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad ** 2 - square[name])
                size = 0.02 * (1 - update / updates) + 0.001
                self.weights[name] -= (size * (mean[name] / (1 - 0.9 ** update)) / (np.sqrt(square[name] / (1 - 0.99 ** update)) + 1e-8)).astype(np.float32)


@dataclass
class ToxicityModel:
    inputs: WordInputs
    network: Network
    shift: float = 0.0  # added to log-odds, so that a text scored 0.3 is on the border

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's score: that of its worst window, 0 without words."""
        spelling = spell(data, offsets)
        text, at = windows(spelling.first)
        worst = np.full(len(offsets) - 1, -np.inf)
        if len(text):
            steps = np.where(at >= 0, spelling.word[at], -1)
            inputs = self.inputs(spelling)
            for lo in range(0, len(steps), 4096):
                np.maximum.at(worst, text[lo:lo + 4096], self.network.forward(inputs, steps[lo:lo + 4096]))
        return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(worst + self.shift, -700, 700))), 0)


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", most: int = 2000, seed: int = 1,
                   telling: int = 4, other: int = 2) -> ToxicityModel:
    """Fit a model to at most `most` toxic and `most` other texts, picked by a hash of the text.

    Half of them tell how often words occur in toxic texts while the other half trains the network,
    which so learns how far to trust words it meets anew. In the end all of them tell it. Of a text, the
    network sees the `telling` windows with the most toxic words and about `other` more while it trains.
    Texts or labels that are null are left out. With one kind of label only, every text scores low.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    sample = [row for kind in (1, 0) for row in
              usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("text"), "text").limit(most).collect()]
    rng = np.random.default_rng(seed)
    sample = [sample[k] for k in rng.permutation(len(sample))]
    counted, seen = _parts(sample[::2]), _parts(sample[1::2])
    model = ToxicityModel(WordInputs(counted), Network(seed), shift=-5.0)
    if len({row.toxic for row in sample[1::2]}) < 2:
        return model
    chosen = [_telling_windows(part, model.inputs, rng, telling, other) for part in seen]
    before = np.cumsum([0, *(len(part.toxic) for part in seen)])
    text = np.concatenate([text + first for (text, _, _), first in zip(chosen, before)])
    inputs = np.concatenate([inputs for _, inputs, _ in chosen]).reshape(-1, FEATURES)
    there = np.concatenate([there for _, _, there in chosen])
    steps = np.where(there, np.arange(there.size).reshape(there.shape), -1)
    target = np.concatenate([part.toxic for part in seen])
    worst = np.append(True, text[1:] != text[:-1])  # the first of each text has the most evidence
    for updates in (200, 200):
        use = worst | (target[text] == 0)
        model.network.train(inputs, steps[use], target[text[use]].astype(np.float32), updates, rng)
        odds = np.concatenate([model.network.forward(inputs, steps[lo:lo + 2048]) for lo in range(0, len(steps), 2048)])
        order = np.lexsort((-odds, text))
        worst = np.zeros(len(text), bool)
        worst[order[np.append(True, text[order][1:] != text[order][:-1])]] = True
    model.shift = 0.0
    model.shift = _border(np.concatenate([model.scores(part.data, part.offsets) for part in seen]), target)
    model.inputs = WordInputs(counted + seen)
    return model


def _telling_windows(part: Part, word_inputs: WordInputs, rng: np.random.Generator, most: int, more: int):
    """Of each text the windows with the most toxic words and a few others: (text, inputs, steps in use)."""
    spelling = spell(part.data, part.offsets)
    text, at = windows(spelling.first)
    inputs = word_inputs(spelling)
    evidence = np.where(at >= 0, inputs[:, [0, 1, 3, 5, 7]].mean(axis=1)[spelling.word[at]], -9).max(axis=1)
    order = np.lexsort((-evidence, text))
    rank = np.arange(len(order)) - np.searchsorted(text, text)  # order keeps the texts in place
    sizes = np.bincount(text, minlength=len(part.toxic))[text]
    order = order[(rank < most) | (rng.random(len(order)) < more / sizes)]
    there = at[order] >= 0
    return text[order], inputs[spelling.word[at[order]]], there


def _border(scores: np.ndarray, target: np.ndarray) -> float:
    """What to add to log-odds so that the cut with the fewest errors, clean texts counting double, scores 0.3."""
    odds = np.log(np.maximum(scores, 1e-300)) - np.log(np.maximum(1 - scores, 1e-16))
    order = np.argsort(odds)
    odds, target = odds[order], target[order]
    errors = np.append(0, np.cumsum(target)) + 2 * np.append(np.cumsum((1 - target)[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    cut = np.clip(best[len(best) // 2], 1, len(odds) - 1)
    return float(np.log(0.3 / 0.7) - np.clip((odds[cut - 1] + odds[cut]) / 2, -30, 30))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add `score` (0 to 1, higher: more likely toxic) and `predicted` (1 from 0.3 up) to the rows.

    All of each text is read. Null texts and texts without words score 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.withColumn("__text", F.col(text_col).cast("string")).drop("score", "predicted")
    return in_arrow(source, partial(_score, model=shared), fields(source, "__text", "score double, predicted int"))


def _score(batches, model):
    for batch in batches:
        at = batch.schema.get_field_index("__text")
        data, offsets = text_buffers(batch.column(at))
        parts = [model.value.scores(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]) for lo, hi in row_groups(offsets, 1 << 20)]
        score = np.concatenate(parts) if parts else np.zeros(0)
        names = [name for name in batch.schema.names if name != "__text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(score), pa.array((score >= 0.3).astype(np.int32))],
                                         [*names, "score", "predicted"])
