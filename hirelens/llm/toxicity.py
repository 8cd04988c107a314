"""Toxicity of texts: a bidirectional gated recurrent network with attention, read over overlapping windows of words.

Each word enters with what its spelling and the word itself say: how much more
often toxic texts hold its runs of characters, and how much more often they hold
the word. The network reads a window of words in both directions, attention picks
the words that count, and the highest window decides for the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import textbytes

WINDOW, STRIDE, HIDDEN = 16, 8, 8
#: A word is looked up whole and by its first bytes, in these lengths.
STEMS = (4, 6, 8)
INPUTS = len(STEMS) + 3
BUCKET_BITS = 18
#: Labelled documents of either class that the model is trained on, at most.
TRAINING_DOCUMENTS = 2000
PREDICTED_FROM = 0.7

Parameters = dict[str, np.ndarray]


def _spelling(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and its stems, and of the four-byte runs that begin at each byte or just before it.

    Also where the words of each text begin and end, and where the runs of each word begin. A-Z count as a-z.
    """
    data, offsets = textbytes.text_bytes(texts)
    starts = textbytes.word_starts(data, offsets)
    words, bounds = textbytes.word_hashes(data, offsets)
    folded = np.full(len(data) + 9, 32, np.uint32)
    folded[1:-8] = np.where((data >= 65) & (data <= 90), data | 32, np.where(textbytes.WHITE_SPACE[data], 32, data))
    runs = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    runs = (runs[:len(data)] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    looked_up, stem, inside = [words], np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for i in range(max(STEMS)):
        letters = folded[starts + 1 + i]
        inside &= letters != 32
        stem |= np.where(inside, letters, 0).astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in STEMS:
            looked_up.append(textbytes.mix(stem + np.uint64(i)))
    return (np.stack(looked_up, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), runs, bounds, starts


def _log_odds(holders: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How much more often toxic texts (row 1) hold something than others (row 0); rare things stay near 0."""
    share = n / n.sum()
    clean, toxic = (holders + 10 * share[:, None]) / share[:, None]
    return np.log(toxic / clean).astype(np.float32)


def word_inputs(texts: pa.Array, word_odds: np.ndarray, run_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of INPUTS numbers for each word, and where the words of each text begin and end."""
    words, runs, bounds, starts = _spelling(texts)
    if not len(words):
        return np.zeros((0, INPUTS), np.float32), bounds
    odds = run_odds[runs]
    lengths = np.diff(np.append(starts, len(odds))).astype(np.float32)
    return np.column_stack([word_odds[words], np.maximum.reduceat(odds, starts), np.add.reduceat(odds, starts) / lengths]), bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; the last one of a text may be short, and a text without words has one."""
    counts = np.maximum(-(-(np.diff(bounds) - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    return bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def new_parameters(seed: int = 5) -> Parameters:
    rng = np.random.default_rng(seed)
    shapes = {f"{k}{d}": s for d in "fb" for k, s in (("W", (INPUTS, 3 * HIDDEN)), ("U", (HIDDEN, 3 * HIDDEN)), ("c", (3 * HIDDEN,)))}
    shapes |= {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    return {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}


def _read(x: np.ndarray, u: np.ndarray, back: bool) -> tuple[np.ndarray, list]:
    """Hidden states (steps, windows, HIDDEN) of one direction from projected inputs, and what the way back needs."""
    states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x))[::-1 if back else 1]:
        g = h @ u
        gates = _sigmoid(x[t, :, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t, :, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
        kept.append((t, h, z, r, new, g[:, 2 * HIDDEN:]))
        h = new + z * (h - new)
        states[t] = h
    return states, kept


def forward(p: Parameters, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probability for each window; x is (WINDOW, windows, INPUTS) and ``there`` marks the places that hold a word."""
    f, kept_f = _read(x @ p["Wf"] + p["cf"], p["Uf"], False)
    b, kept_b = _read(x @ p["Wb"] + p["cb"], p["Ub"], True)
    states = np.concatenate([f, b], axis=2)
    attention = np.where(there, states @ p["attend"], np.float32(-30))
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    return _sigmoid(pooled @ p["out"] + p["bias"]), (x, states, attention, pooled, kept_f, kept_b)


def gradients(p: Parameters, cache: tuple, error: np.ndarray) -> Parameters:
    """Gradients of the mean log loss; ``error`` is probability minus label for each window."""
    x, states, attention, pooled, kept_f, kept_b = cache
    e = (error / len(error)).astype(np.float32)
    grads = {"out": pooled.T @ e, "bias": e.sum(keepdims=True)}
    d_pooled = e[:, None] * p["out"]
    d_attention = attention * ((states * d_pooled).sum(axis=2) - (pooled * d_pooled).sum(axis=1))
    grads["attend"] = np.einsum("tw,twh->h", d_attention, states)
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * p["attend"]
    for d, kept, own in (("f", kept_f, d_states[:, :, :HIDDEN]), ("b", kept_b, d_states[:, :, HIDDEN:])):
        u, carried = p["U" + d], np.zeros_like(own[0])
        w_grad, u_grad, c_grad = np.zeros_like(p["W" + d]), np.zeros_like(u), np.zeros_like(p["c" + d])
        for t, h, z, r, new, g in reversed(kept):
            dh = own[t] + carried
            d_new = dh * (1 - z) * (1 - new * new)
            d_in = np.concatenate([dh * (h - new) * z * (1 - z), d_new * g * r * (1 - r), d_new], axis=1)
            d_hidden = d_in.copy()
            d_hidden[:, 2 * HIDDEN:] *= r
            w_grad += x[t].T @ d_in
            u_grad += h.T @ d_hidden
            c_grad += d_in.sum(axis=0)
            carried = dh * z + d_hidden @ u.T
        grads |= {"W" + d: w_grad, "U" + d: u_grad, "c" + d: c_grad}
    return grads


def _gather(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = first + np.arange(WINDOW)[:, None]
    there = places < end
    x = inputs[np.minimum(places, len(inputs) - 1)] if len(inputs) else np.zeros((*places.shape, INPUTS), np.float32)
    return x * there[:, :, None], there


class Model:
    """Log odds of words and character runs, and the network that reads them; trained in the calling process."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, rounds: int = 4, epochs: int = 4, seed: int = 5) -> None:
        order = np.argsort(~toxic, kind="stable")
        texts, toxic = texts.take(pa.array(order)), toxic[order]
        words, runs, bounds, starts = _spelling(texts)
        held = self._holders(words, bounds, toxic), self._holders(runs, np.append(starts, len(runs))[bounds], toxic)
        n = np.array([(~toxic).sum(), toxic.sum()])
        self.word_odds, self.run_odds = (_log_odds(h, n) for h in held)
        self.parameters = new_parameters(seed)
        # A training text is judged by what the others hold, as a new text will be.
        parts = [word_inputs(part, *(_log_odds(np.maximum(h - own, 0), n) for h in held))
                 for part, own in ((texts[:n[1]], [[0], [1]]), (texts[n[1]:], [[1], [0]]))]
        inputs = np.concatenate([x for x, _ in parts])
        first, text = windows(bounds)
        # Which windows make a text toxic is not labelled: at first those with the most telling words, then those the network rates highest.
        totals = np.append(0, np.cumsum(inputs.max(axis=1)))
        rating = totals[np.minimum(first + WINDOW, bounds[text + 1])] - totals[first]
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parameters.items()}
        step = 0
        for _ in range(rounds):
            best = np.lexsort((-rating, text))
            place = np.arange(len(text)) - np.searchsorted(text[best], text[best])
            chosen = best[(place == 0) | ~toxic[text[best]] & (place < 3)]
            others = np.flatnonzero(~toxic[text])
            for _ in range(epochs):
                good = np.append(chosen[~toxic[text[chosen]]], rng.choice(others, min(len(others), 2 * len(chosen))))
                bad = rng.choice(chosen[toxic[text[chosen]]], 1 + len(good) // 4)
                order = rng.permutation(np.append(good, bad))
                for part in np.array_split(order, max(1, len(order) // 512)):
                    step += 1
                    x, there = _gather(inputs, first[part], bounds[text[part] + 1])
                    guess, cache = forward(self.parameters, x, there)
                    for k, g in gradients(self.parameters, cache, guess - toxic[text[part]]).items():
                        m, v = moments[k]
                        m += 0.1 * (g - m)
                        v += 0.01 * (g * g - v)
                        self.parameters[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            rating = self._rate(inputs, first, bounds[text + 1])

    @staticmethod
    def _holders(buckets: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """The number of texts of either class that hold each bucket."""
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for a, b, t in zip(bounds[:-1].tolist(), bounds[1:].tolist(), toxic.tolist()):
            counts[int(t)][np.unique(buckets[a:b])] += 1
        return counts

    def _rate(self, inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.float32)
        for i in range(0, len(first), 2048):
            out[i:i + 2048] = forward(self.parameters, *_gather(inputs, first[i:i + 2048], end[i:i + 2048]))[0]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window of each text."""
        inputs, bounds = word_inputs(texts, self.word_odds, self.run_odds)
        first, text = windows(bounds)
        return np.maximum.reduceat(self._rate(inputs, first, bounds[text + 1]), np.searchsorted(text, np.arange(len(texts)))).astype(np.float64)


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, seed: int = 5) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks toxic documents with 1 and others with 0;
    ``usable`` may restrict the labels that are learned from. The model is trained
    on up to TRAINING_DOCUMENTS of either class, chosen by hash. The score is 0 to 1
    and comes from the text alone; predicted is 1 from PREDICTED_FROM on. Null and
    empty texts are scored like a window without words. Where the labels lack
    one of the classes, every score is the share of toxic labels, or 0. Other
    columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    judged = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    judged = (judged.where(usable) if usable is not None else judged).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = F.xxhash64("doc_id", F.lit(seed))
    chosen = [judged.where(F.col("toxic") == t).orderBy(by_hash, "doc_id").limit(TRAINING_DOCUMENTS) for t in (0, 1)]
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id").combine_chunks()
    toxic = sample["toxic"].to_numpy().astype(bool)
    if len(toxic) and 0 < toxic.sum() < len(toxic):
        # One array of texts, whatever the number of batches they came in.
        scored = texts.mapInArrow(_score(Model(sample["text"].cast(pa.large_string()).combine_chunks(), toxic, seed=seed)), "doc_id long, score double")
    else:
        scored = texts.select("doc_id", F.lit(float(toxic.mean()) if len(toxic) else 0.0).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))
