"""Document fingerprints: one-permutation MinHash with packed low-order bits.

The hash of every five-word shingle falls into one of 512 bins by its leading
bits, and each bin keeps its smallest hash. An empty bin copies the first full
bin in its own fixed random order (optimal densification), so sparse texts
compare fairly too. Of every bin four bits are stored. Unequal bins agree by
chance once in 16 times, which ``likeness`` corrects for: it estimates the
Jaccard similarity of two texts' shingle sets from 0 to 1.

Equal texts have equal fingerprints. A text without words, or a null, has the
empty fingerprint, which is like itself (1) and like nothing else (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm import shingles
from countml.sources.sinks import ship_package
from countml.sources.tables import load

BIN_BITS = 9
BINS = 1 << BIN_BITS
BITS = 4

_ORDER = np.argsort(shingles.constants(BINS * BINS, 5).reshape(BINS, BINS), axis=1)  # probes of each bin
_MARK = shingles.constants(BINS, 6)


def _packed(texts: pa.Array) -> list[bytes]:
    hashes, offsets = shingles.shingle_hashes(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    bins = np.full(n * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(bins, owner * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
    bins = bins.reshape(n, BINS)
    full = bins != np.iinfo(np.uint64).max
    some = full.any(axis=1)
    row, place = np.nonzero(~full & some[:, None])
    probe = 0
    while len(row):
        source = _ORDER[place, probe]
        hit = full[row, source]
        bins[row[hit], place[hit]] = bins[row[hit], source[hit]]
        row, place, probe = row[~hit], place[~hit], probe + 1
    low = (shingles.mix(bins ^ _MARK) & np.uint64(15)).astype(np.uint8)
    packed = low[:, 0::2] << 4 | low[:, 1::2]
    return [p.tobytes() if s else b"" for p, s in zip(packed, some)]


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The packed fingerprint of every text, 256 bytes each; empty without words."""
    return [p for part in shingles.slices(texts) for p in _packed(texts.slice(*part))]


def likeness(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Estimated Jaccard similarity of paired fingerprints, corrected for chance agreement."""
    out = np.array([float(not a and not b) for a, b in zip(left, right)])
    both = [i for i, (a, b) in enumerate(zip(left, right)) if a and b]
    if both:
        differ = (np.frombuffer(b"".join(left[i] for i in both), np.uint8)
                  ^ np.frombuffer(b"".join(right[i] for i in both), np.uint8)).reshape(len(both), -1)
        equal = ((differ >> 4 == 0).sum(axis=1) + (differ & 15 == 0).sum(axis=1)) / BINS
        chance = 1 / (1 << BITS)
        out[both] = np.clip((equal - chance) / (1 - chance), 0, 1)
    return out


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of sorted documents, of their edited texts and of the documents after them.

    Rows come in blocks; each block ends with a copy of the document that follows its last one.
    """
    held: tuple | None = None  # the row whose next document has not come yet
    for batch in batches:
        for place in shingles.slices(batch.column(2)):
            part = batch.slice(*place)
            ids, copies = part.column(0).to_pylist(), part.column(1).to_pylist()
            texts = [t or "" for t in part.column(2).to_pylist()]
            prints = fingerprints(pa.array(texts, pa.large_string()))
            rows = ([held] if held else []) + list(zip(ids, copies, texts, prints))
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
            edited = []
            for (_, _, text, _), (_, _, after, _) in pairs:
                half = len(text) // 2
                edited.append(text[:len(text) - half] + after[:half])
            own = [a[3] for a, _ in pairs]
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for a, _ in pairs], pa.int64()),
                pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited], pa.string()),
                pa.array([base64.b64encode(p).decode() for p in own], pa.string()),
                pa.array([base64.b64encode(p).decode() for p in changed], pa.string()),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, [b[3] for _, b in pairs])),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                      "near_edited", "near_next"])


def _block(key, bounds: list[int]):
    """The number of bounds above a key, as a balanced tree of comparisons."""
    def choose(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF(_key >= {bounds[mid]}L, {choose(low, mid)}, {choose(mid + 1, high)})"
    return F.expr(choose(0, len(bounds)))


def edit_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell a half-rewritten document from an unrelated one.

    The last half of every document is replaced by the start of the next one, in descending order
    of doc_id (after the last comes the first; a null id counts as the smallest). Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Documents are sorted in blocks cut at quantiles of the id; the first document of a block is
    also sent to the block before it, so every task finds its neighbours at hand.
    """
    ship_package(spark)
    docs = load(spark, data_dir, "documents")
    lowest = -(2**63) + 1
    keyed = docs.select("doc_id", F.greatest(F.coalesce("doc_id", F.lit(lowest)), F.lit(lowest)).alias("_key"), "text")
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("_key", [i / n for i in range(1, n)], F.lit(100 * n))).first()[0]
    block = _block("_key", sorted(set(cuts or []), reverse=True))
    firsts = sorted(tuple(r) for r in keyed.select("_key", block.alias("b")).groupBy("b").agg(F.max("_key")).collect())
    before = [firsts[i - 1][0] for i in range(len(firsts))]  # the block that a block's first document closes
    closes = F.element_at(F.create_map(*[F.lit(x) for (_, key), b in zip(firsts, before) for x in (key, b)]),
                          F.col("_key")) if firsts else F.lit(None).cast("int")
    placed = (keyed.withColumn("_places", F.array_compact(F.array(
        F.struct(block.alias("b"), F.lit(False).alias("copy")),
        F.when(closes.isNotNull(), F.struct(closes.alias("b"), F.lit(True).alias("copy"))))))
        .select("doc_id", "_key", "text", F.explode("_places").alias("_p"))
        .select("doc_id", "_key", "text", "_p.b", "_p.copy"))
    ordered = (placed.repartitionById(n, "b")
               .sortWithinPartitions("copy", F.desc("_key"), F.xxhash64("text")))
    return ordered.select("doc_id", "copy", "text").mapInArrow(
        _with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double")
