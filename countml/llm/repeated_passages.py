"""Remove passages that repeat, with a family of suffix indexes that grows batch by batch.

Of every text, suffixes are indexed at anchors: the smallest hash of 64 bytes within any 200 bytes
in a row marks one, so equal passages of 200 bytes have the same anchors wherever they stand. An
entry is the anchor's hash with a hash of its stretch, the bytes of all 200-byte strings that chose
this anchor. A batch's entries are sorted by anchor and merge-scanned against each level of the
family; the batch then becomes a level, and levels of equal size merge, so their number stays
logarithmic. Entries that share an anchor with another one are the candidates.

A stretch that occurs again as a whole is repeated. Where only the anchor agrees, at the edges of a
passage, parts of eight 200-byte strings are compared in the same way, and then single strings. Bytes covered by a repeated
string are removed; strings are judged on the texts as they came, and never cross documents.

A null text is empty. Rows that repeat count as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.shingles import constants, mix, text_bytes
from countml.sources.sinks import run_dir, ship_package, write_table
from countml.sources.tables import load

LENGTH = 200  # bytes of a repeated passage, at least
GRAM = 64  # bytes that an anchor's hash covers
PART = 8  # strings that are compared together at the edges of passages
BATCHES = 2
SLOTS = 1 << 24  # of the bit map that tells documents without a match
_BLOCK = 1 << 20  # string starts that are hashed at a time, which bounds the working memory
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = constants(256, 11)
_POWERS: dict[str, np.ndarray] = {}

_ENTRY = "doc long, anchor long, stretch long, at int, strings int, lead int"


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class _Hashes:
    """Hashes of any stretch of a block of bytes, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _power(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of the batch that overlap, so that every 200-byte string lies whole in one of them."""
    for at in range(0, max(0, len(data) - LENGTH + 1), _BLOCK):
        yield at, data[at:at + _BLOCK + LENGTH - 1]


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        ids = batch.column(0).to_numpy()
        for at, block in _blocks(data, offsets):
            hashes = _Hashes(block)
            grams = hashes.windows(GRAM)
            places = np.arange(len(grams), dtype=np.uint64)
            least = _least_in_window((grams & ~np.uint64(0x1FFFFF)) | places, LENGTH - GRAM + 1)
            chosen = (least & np.uint64(0x1FFFFF)).astype(np.int64)
            starts = np.arange(len(chosen)) + at
            doc = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + LENGTH <= offsets[doc + 1]
            new = np.ones(len(chosen), dtype=bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
            first = np.flatnonzero(new & inside)
            if not len(first):
                continue
            group = np.cumsum(new & inside)[inside] - 1
            count = np.bincount(group, minlength=len(first))
            stretch = hashes.of(first, first + count + LENGTH - 1) + count.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[doc[first]]), pa.array(grams[chosen[first]].view(np.int64)),
                pa.array(stretch.view(np.int64)), pa.array((first + at - offsets[doc[first]]).astype(np.int32)),
                pa.array(count.astype(np.int32)), pa.array((chosen[first] - first).astype(np.int32))],
                names=["doc", "anchor", "stretch", "at", "strings", "lead"])


class SuffixFamily:
    """Levels of sorted entries below a folder; ``add`` scans a new batch against them and keeps it."""

    def __init__(self, folder: str) -> None:
        self.folder, self.levels, self.steps = folder, [], 0

    def _write(self, entries: DataFrame, name: str) -> DataFrame:
        self.steps += 1
        return write_table(entries, f"{self.folder}/{self.steps}-{name}")

    def add(self, entries: DataFrame) -> DataFrame:
        """Anchors that the batch repeats, within itself or from an earlier batch."""
        batch = self._write(entries, "level")
        own = self._write(batch.groupBy("anchor").agg(F.count("*").alias("n")).sortWithinPartitions("anchor"), "anchors")
        repeated = own.filter("n > 1").select("anchor")
        for _, _, anchors in self.levels:  # one row for each anchor on both sides, however common it is
            repeated = repeated.union(own.select("anchor").join(anchors.select("anchor"), "anchor", "left_semi"))
        found = self._write(repeated, "repeated")
        self.levels.append((1, batch, own))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer, x), (_, older, y) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, older.union(newer), y.union(x)))
        return found

    def entries(self) -> DataFrame:
        """All entries of all levels."""
        out = self.levels[0][1]
        for _, level, _ in self.levels[1:]:
            out = out.union(level)
        return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches cut into parts of up to PART strings, counted from the anchor, as entries of their own.

    The anchor of a part is the hash of the bytes that all its strings have in common.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer((batch.column(1)[row].as_py() or "").encode("utf-8"), np.uint8)
            out = []
            for span in batch.column(2)[row].as_py():
                at, count, lead = span["at"], span["strings"], span["lead"]
                hashes = _Hashes(data[at:at + count + LENGTH - 1])
                part = (np.arange(count) - lead) // PART
                first = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
                size = np.diff(first, append=count)
                begin = lead + PART * part[first]
                out.append((hashes.of(begin + PART - 1, begin + LENGTH),
                            hashes.of(first, first + size + LENGTH - 1) + size.astype(np.uint64), first + at, size))
            anchor, stretch, places, sizes = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(places), batch.column(0)[row].as_py())), pa.array(anchor.view(np.int64)),
                pa.array(stretch.view(np.int64)), pa.array(places.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                pa.array(np.zeros(len(places), np.int32))],
                names=["doc", "anchor", "stretch", "at", "strings", "lead"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each 200-byte string in the stretches that are compared one by one."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc, text, spans = (batch.column(i)[row] for i in range(3))
            data = np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8)
            at, out = [], []
            for span in spans.as_py():
                piece = data[span["at"]:span["at"] + span["strings"] + LENGTH - 1]
                out.append(_Hashes(piece).windows(LENGTH))
                at.append(np.arange(span["at"], span["at"] + span["strings"], dtype=np.int32))
            if out:
                places = np.concatenate(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), doc.as_py())), pa.array(np.concatenate(out).view(np.int64)),
                     pa.array(places)], names=["doc", "string", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in range(batch.num_rows):
            data = (batch.column(1)[row].as_py() or "").encode("utf-8")
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            for span in batch.column(2)[row].as_py() or []:
                edges[span["at"]] += 1
                edges[span["at"] + span["strings"] + LENGTH - 1] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            starts = gone & ~np.concatenate([[False], gone[:-1]]) if len(gone) else gone
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int(starts.sum()), kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
             pa.array([r[3] for r in rows], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _marked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe`` that is true wherever ``doc`` stands in ``docs``, and seldom elsewhere.

    It saves shuffling texts for nothing. The broadcast bit map has at most SLOTS / 64 rows.
    """
    slot = F.pmod("doc", F.lit(SLOTS))
    bits = docs.select(slot.alias("s")).groupBy(F.expr("s DIV 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(s % 64 AS INT))")).alias("bits"))
    bit = F.expr(f"shiftrightunsigned(coalesce(bits, 0L), CAST(pmod(doc, {SLOTS}) % 64 AS INT)) & 1L = 1L")
    return rows.join(F.broadcast(bits), F.expr(f"pmod(doc, {SLOTS}) DIV 64 = word"), "left").select(
        *rows.columns, bit.alias("maybe"))


def _compare(entries: DataFrame, path: str) -> DataFrame:
    """Entries that occur again as a whole, and one of each kind that shares only its anchor with others."""
    kinds = write_table(entries.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first")), f"{path}/counted")
    several = write_table(kinds.groupBy("anchor").agg(F.count("*").alias("stretches")).filter("stretches > 1")
                          .select(F.col("anchor").alias("shared")), f"{path}/several")
    kinds = write_table(kinds.join(several, F.col("anchor") == F.col("shared"), "left").select(
        "anchor", "stretch", "first", (F.col("n") > 1).alias("whole"), F.col("shared").isNotNull().alias("edge"))
        .filter("whole OR edge"), f"{path}/kinds")
    marked = entries.join(kinds, ["anchor", "stretch"]).select(
        "doc", "at", "strings", "lead", "whole",
        (F.col("edge") & (F.struct("doc", "at") == F.col("first"))).alias("compare"))
    return write_table(marked.filter("whole OR compare"), f"{path}/marked")


def _with_texts(rows: DataFrame, marked: DataFrame, path: str) -> DataFrame:
    """``doc, text, spans``: texts with the stretches that have to be compared in smaller pieces."""
    spans = write_table(marked.filter("compare").groupBy("doc").agg(
        F.collect_list(F.struct("at", "strings", "lead")).alias("spans")), path)  # of one text
    return _marked(rows, spans).filter("maybe").select("doc", "text").join(spans, "doc").dropDuplicates(["doc"])


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   batches: int = BATCHES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` holds the remaining bytes."""
    spark = documents.sparkSession
    ship_package(spark)
    path = run_dir(spark, "repeated_passages")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                            F.xxhash64(id_col, text_col).alias("doc"))
    family = SuffixFamily(f"{path}/family")
    repeated = None
    for i in range(batches):
        batch = rows.filter(F.pmod("doc", F.lit(batches)) == i).select("doc", "text").mapInArrow(_entries, _ENTRY)
        found = family.add(batch)
        repeated = found if repeated is None else repeated.union(found)
    repeated = write_table(repeated.distinct(), f"{path}/anchors")
    candidates = write_table(family.entries().join(repeated, "anchor", "left_semi"), f"{path}/candidates")
    marked = _compare(candidates, f"{path}/stretches")
    parts = _with_texts(rows, marked, f"{path}/edges").mapInArrow(_parts, _ENTRY)
    smaller = _compare(write_table(parts, f"{path}/parts"), f"{path}/smaller")
    strings = write_table(_with_texts(rows, smaller, f"{path}/rest").mapInArrow(
        _strings, "doc long, string long, at int"), f"{path}/strings")
    again = write_table(strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string"),
                        f"{path}/again")
    single = strings.join(again, "string").select("doc", "at", F.lit(1).alias("strings"))
    found = marked.union(smaller).filter("whole").select("doc", "at", "strings")
    spans = found.union(single).groupBy("doc").agg(
        F.collect_list(F.struct("at", "strings")).alias("spans"))
    spans = write_table(spans, f"{path}/spans")
    marked_rows = _marked(rows, spans)
    cut = marked_rows.filter("maybe").join(spans, "doc", "left").select("doc_id", "text", "spans")
    whole = marked_rows.filter("NOT maybe").select("doc_id", "text", F.lit(None).cast(cut.schema["spans"].dataType))
    return cut.union(whole).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document."""
    cut = remove_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
