"""Toxicity of whole texts: a bidirectional gated recurrent network with attention, in NumPy.

A text is read as words, runs of letters in lower case. A word's input is a vector of its own plus
the mean vector of its character n-grams, ends included, so that unseen forms of known words are
recognised. Overlapping windows of words pass through a recurrent layer in each direction; attention
weighs the states of all words of the window, and the weighted mean decides. A text is as toxic as
its worst window, and every window of every text is scored.

Labels hold for whole texts, but only some windows of a toxic text are toxic. So training first draws
a window of each text at random, and later takes the one that the network finds worst at that time.
The labels have equal shares in every step, however rare one of them is.

A null text, or one without a letter, has score 0; so have all texts if there is no example of both
labels to learn from. Everything is seeded: equal training rows give equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.shingles import constants, mix, slices
from countml.sources.sinks import ship_package
from countml.sources.tables import load

WINDOW = 48  # words
STRIDE = 36  # words from one window's start to the next one's
UNITS = 8  # of the recurrent layer in each direction
INPUTS = 16  # length of a word's vector
BUCKETS = 1 << 16  # for words and n-grams, by hash
GRAMS = (3, 4, 5)  # characters of an n-gram
TOGETHER = 1024  # windows scored at a time
TOXIC = 0.7  # least score of a text that counts as toxic
SAMPLE = 3_000  # labelled documents that the network is fitted on, at most about
SAMPLE_CHARS = 20_000  # of a document that it is fitted on

_PLACE = constants(64, 11)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For all texts end to end the code of every word, the texts' offsets, and the distinct words."""
    lists = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), r"[^\p{L}]+")
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.not_equal(flat, "")
    coded = flat.filter(full).dictionary_encode()
    counts = np.bincount(owner.filter(full).to_numpy(zero_copy_only=False), minlength=len(texts))
    return (coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(counts)]),
            coded.dictionary.to_pylist())


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; each word lies in one at least."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = offsets[text] + number * STRIDE
    return first, np.minimum(WINDOW, offsets[text + 1] - first), text


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words themselves, and of their n-grams end to end with offsets."""
    chars = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    borders = np.flatnonzero(chars == 0)
    owner = np.repeat(np.arange(len(words)), np.diff(borders))
    place = np.arange(len(owner)) - borders[owner]
    letters = mix(chars[:-1] * _PLACE[0] + place.astype(np.uint64))
    whole = mix(np.add.reduceat(letters, borders[:-1])) % np.uint64(BUCKETS)
    padded = np.concatenate([chars, np.zeros(max(GRAMS), dtype=np.uint64)])
    found, owners = [], []
    for n in GRAMS:
        inside = np.flatnonzero(np.arange(len(owner)) + n - 1 <= borders[owner + 1])
        code = sum(((padded[inside + j] + np.uint64(1)) * _PLACE[j + 1] for j in range(n)), np.uint64(n))
        found.append(mix(code) % np.uint64(BUCKETS))
        owners.append(owner[inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (whole.astype(np.int64), np.concatenate(found)[order].astype(np.int64),
            np.searchsorted(owners[order], np.arange(len(words) + 1)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_rows(rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups and the sums of their rows."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    return groups[order][starts], np.add.reduceat(rows[order], starts, axis=0)


class ToxicityNetwork:
    """The network's weights, its scores and their gradients. The two directions are stacked."""

    def __init__(self, seed: int = 1, dtype: type = np.float32) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(dtype)
        self.weights = {
            "words": np.zeros((BUCKETS, INPUTS), dtype), "grams": np.zeros((BUCKETS, INPUTS), dtype),
            "inputs": normal(INPUTS ** -0.5, INPUTS, 6 * UNITS), "bias": np.zeros(6 * UNITS, dtype),
            "states": normal(UNITS ** -0.5, 2, UNITS, 3 * UNITS), "attention": normal(0.1, 2 * UNITS),
            "out": normal(0.1, 2 * UNITS), "out_bias": np.zeros(1, dtype)}

    def _vectors(self, features: tuple) -> np.ndarray:
        whole, grams, offsets = features
        out = self.weights["words"][whole]
        for at in range(0, len(out), 8192):  # the vectors of all n-grams at once would need much memory
            ends = offsets[at:at + 8193]
            sums = np.add.reduceat(self.weights["grams"][grams[ends[0]:ends[-1]]], ends[:-1] - ends[0], axis=0)
            out[at:at + 8192] += sums / np.diff(ends).astype(out.dtype)[:, None]
        return out

    def _gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates of both directions; the last row is for padding."""
        gates = vectors @ self.weights["inputs"] + self.weights["bias"]
        return np.concatenate([gates, np.zeros_like(gates[:1])]).reshape(-1, 2, 3 * UNITS)

    def _run(self, gates: np.ndarray, tokens: np.ndarray, keep: list | None = None) -> tuple:
        """States of all words (word, direction and unit, window), attention, their mean, and the logits."""
        padding = len(gates) - 1
        size, length = tokens.shape
        both = np.stack([tokens.T, tokens.T[::-1]], axis=1)  # step, direction, window
        inside = (both != padding)[:, :, None].astype(gates.dtype)
        recurrent = self.weights["states"].transpose(0, 2, 1).copy()
        states = np.empty((length, 2 * UNITS, size), gates.dtype)
        h = np.zeros((2, UNITS, size), gates.dtype)
        own = np.empty((2, 3 * UNITS, size), gates.dtype)
        for t in range(length):
            for side in (0, 1):
                own[side] = gates[both[t, side], side].T
            past = recurrent @ h
            gate = _sigmoid(own[:, :2 * UNITS] + past[:, :2 * UNITS])
            update, reset = gate[:, :UNITS], gate[:, UNITS:]
            new = np.tanh(own[:, 2 * UNITS:] + reset * past[:, 2 * UNITS:])
            if keep is not None:
                keep.append((h, past[:, 2 * UNITS:], update, reset, new, inside[t]))
            h = (new + update * (h - new)) * inside[t]
            states[t, :UNITS], states[length - 1 - t, UNITS:] = h
        energy = np.where(tokens.T != padding, self.weights["attention"] @ states, -np.inf)
        attention = np.exp(energy - energy.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tkb->kb", attention, states)
        return states, attention, pooled, self.weights["out"] @ pooled + self.weights["out_bias"]

    def gradients(self, features: tuple, tokens: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> tuple:
        """Log loss, its gradients, and for the two tables of vectors the rows they belong to."""
        w, keep = self.weights, []
        vectors = self._vectors(features)
        gates = self._gates(vectors)
        states, attention, pooled, logits = self._run(gates, tokens, keep)
        loss = float((shares * (np.logaddexp(0, logits) - labels * logits)).sum())
        d_logit = (shares * (_sigmoid(logits) - labels)).astype(gates.dtype)
        d_pooled = w["out"][:, None] * d_logit
        d_weight = np.einsum("tkb,kb->tb", states, d_pooled)
        d_energy = attention * (d_weight - (attention * d_weight).sum(axis=0))
        d_states = attention[:, None] * d_pooled + d_energy[:, None] * w["attention"][:, None]
        grads = {"out": pooled @ d_logit, "out_bias": d_logit.sum(keepdims=True),
                 "attention": np.einsum("tb,tkb->k", d_energy, states), "states": np.zeros_like(w["states"])}
        length = len(states)
        d_own = np.empty((length, 2, tokens.shape[0], 3 * UNITS), gates.dtype)
        dh = np.zeros((2, UNITS, tokens.shape[0]), gates.dtype)
        for t in range(length - 1, -1, -1):
            h, past, update, reset, new, inside = keep[t]
            dh[0] += d_states[t, :UNITS]
            dh[1] += d_states[length - 1 - t, UNITS:]
            dh *= inside
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_own[t] = np.concatenate([d_update, d_reset, d_new], axis=1).transpose(0, 2, 1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grads["states"] += h @ d_past.transpose(0, 2, 1)
            dh = dh * update + w["states"] @ d_past
        d_gates = np.zeros_like(gates)
        for side, order in enumerate((tokens.T, tokens.T[::-1])):
            rows, sums = _sum_rows(d_own[:, side].reshape(-1, 3 * UNITS), order.reshape(-1))
            d_gates[rows, side] = sums
        d_gates = d_gates[:-1].reshape(len(vectors), -1)
        grads |= {"inputs": vectors.T @ d_gates, "bias": d_gates.sum(axis=0)}
        d_vectors = d_gates @ w["inputs"].T
        whole, grams, offsets = features
        counts = np.diff(offsets)
        rows = {}
        rows["words"], grads["words"] = _sum_rows(d_vectors, whole)
        rows["grams"], grads["grams"] = _sum_rows(np.repeat(d_vectors / counts[:, None], counts, axis=0), grams)
        return loss, grads, rows

    def window_scores(self, codes: np.ndarray, features: tuple, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The score of every window over a row of word codes; ``features`` are those of the coded words."""
        gates = self._gates(self._vectors(features))
        out = np.empty(len(first))
        order = np.argsort(-length, kind="stable")  # short windows together, as padding costs time
        for at in range(0, len(order), TOGETHER):
            own = order[at:at + TOGETHER]
            out[own] = _sigmoid(self._run(gates, _tokens(codes, first[own], length[own], len(gates) - 1))[-1])
        return out

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The score of every text: that of its worst window."""
        codes, offsets, words = split_words(texts)
        first, length, text = windows(offsets)
        out = np.zeros(len(texts))
        if words:
            np.maximum.at(out, text, self.window_scores(codes, _word_features(words), first, length))
        return out


def _tokens(codes: np.ndarray, first: np.ndarray, length: np.ndarray, padding: int) -> np.ndarray:
    place = np.arange(length.max())
    return np.where(place < length[:, None], codes[np.minimum(first[:, None] + place, len(codes) - 1)], padding)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 800, batch_size: int = 32, rate: float = 0.05,
          least_texts: int = 3, seed: int = 1) -> ToxicityNetwork:
    """Fit a network to labelled texts by AdaGrad steps over one window of every text an epoch.

    A third of the steps takes random windows, the others take each text's worst one. Words and
    n-grams that stand in fewer than ``least_texts`` texts would only tell these texts apart, so their
    vectors stay zero.
    """
    network, rng = ToxicityNetwork(seed), np.random.default_rng(seed)
    squares = {k: np.full_like(v, 1e-6) for k, v in network.weights.items()}
    codes, offsets, words = split_words(texts)
    first, length, text = windows(offsets)
    features = whole, grams, bounds = _word_features(words)
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(offsets)) * len(words) + codes)
    texts_of = np.bincount(pairs % len(words), minlength=len(words))
    learnt = {"words": np.bincount(whole, texts_of, BUCKETS) >= least_texts,
              "grams": np.bincount(grams, np.repeat(texts_of, np.diff(bounds)), BUCKETS) >= least_texts}
    weight = 0.5 / np.maximum(1, np.bincount(labels, minlength=2))[labels] * len(labels)
    done = ranked = 0
    while done < steps:
        if 3 * done < steps:
            rank = rng.random(len(first))
        elif not ranked or done >= ranked + steps // 16:
            rank, ranked = network.window_scores(codes, features, first, length), done
        order = np.lexsort((rank, text))
        best = order[np.flatnonzero(np.diff(text[order], append=-1))]  # the last window of each text
        best = rng.permutation(best)
        for at in range(0, len(best), batch_size):
            own = best[at:at + batch_size]
            used, tokens = np.unique(_tokens(codes, first[own], length[own], len(words)), return_inverse=True)
            used = used[used < len(words)]
            counts = np.diff(bounds)[used]
            places = np.repeat(bounds[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            own_features = whole[used], grams[places], np.concatenate([[0], np.cumsum(counts)])
            share = weight[text[own]] / len(own)
            _, grads, rows = network.gradients(own_features, tokens.reshape(len(own), -1), labels[text[own]], share)
            for name, g in grads.items():
                changed = slice(None)
                if name in rows:
                    kept = learnt[name][rows[name]]
                    changed, g = rows[name][kept], g[kept]
                squares[name][changed] += g * g
                network.weights[name][changed] -= rate * g / np.sqrt(squares[name][changed])
            done += 1
    return network


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_documents: int = SAMPLE, max_chars: int = SAMPLE_CHARS) -> ToxicityNetwork | None:
    """Learn from labelled documents, or return None where there are not both kinds of them.

    ``labels`` has ``id_col`` and a label of 0 or 1; an id with several counts as toxic if one says so.
    About ``max_documents`` are drawn by a hash of their ids, half of them with either label as far as
    there are as many, and those of more than ``max_chars`` characters are left out.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("label"))
    sizes = dict(known.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64(id_col, F.lit("toxicity")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, max_documents / 2 / sizes.get(1, 1)).otherwise(max_documents / 2 / sizes.get(0, 1))
    wanted = F.broadcast(known.filter(draw < share).withColumnRenamed(id_col, "wanted"))  # ids, not texts
    found = documents.select(F.col(id_col).alias("wanted"), F.col(text_col).alias("text")).filter(
        (F.length("text") <= max_chars) & F.col("text").rlike(r"\p{L}")).join(wanted, "wanted")
    rows = sorted((r.text, r.label) for r in found.select("text", "label").collect())
    if len({label for _, label in rows}) < 2:
        return None
    return train(pa.array([t for t, _ in rows], pa.large_string()), np.array([label for _, label in rows]))


def score(network: ToxicityNetwork | None, spark: SparkSession, text: Column) -> Column:
    """The toxicity of a text column, from 0 to 1."""
    if network is None:
        return F.lit(0.0)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(texts.slice(*part)) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return predict(text)


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    A third of the documents, chosen by a checksum of the id, is held out: the network never sees
    their labels.
    """
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = fit(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(network, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
