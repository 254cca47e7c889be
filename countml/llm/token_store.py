"""Token ids in binary shards, with a minimal perfect hash index from document key to ids.

A store is a folder. ``ids-*.bin`` shards hold the raw little-endian ids of documents in ascending
key order (two bytes per id when the vocabulary allows it, else four), then the documents' offsets
and a trailer. ``index-*.npz`` parts map a key to its places: a multi-level minimal perfect hash
gives every key its own slot, and the slot's stored fingerprint tells foreign keys apart, so a lookup
reads a constant number of values for every shard that holds the key.

Tasks give their files names of their own and a file counts only once its task has succeeded, so
retried or duplicated tasks do no harm. Rows that repeat a key follow each other in the order of
their texts' hashes, over as many tasks and shards as they need, and are all returned for it. A null key counts as the smallest integer; a null text is empty.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countml.llm.shingles import constants, mix, slices
from countml.sources.sinks import run_dir, ship_package, write_table
from countml.sources.tables import load

SHARD_IDS = 16_000_000  # ids after which a new shard begins
PART_KEYS = 100_000  # keys of an index part, on average
END = 0  # id that closes every document
NULL_KEY = -(2**63)
# a space next to other white space: such texts are encoded in one piece
_LOOSE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}] | [\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_SALTS = constants(64, 7)


def _open(path: str):
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def _write(path: str, parts: list) -> None:
    system, name = _open(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    with system.open_output_stream(name) as out:
        for part in parts:
            out.write(part)


def _read(path: str) -> bytes:
    system, name = _open(path)
    with system.open_input_stream(name) as source:
        return source.read()


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of consecutive ranges, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _encode_all(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lengths = np.array([len(x) for x in found], dtype=np.int64)
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


def _id_bytes(tokenizer) -> np.ndarray:
    """How many bytes each id stands for: byte-level tokens have a character for every byte."""
    sizes = {i: len(token) for token, i in tokenizer.get_vocab().items()}
    sizes |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    out = np.zeros(max(sizes, default=-1) + 1, dtype=np.int64)
    out[list(sizes)] = list(sizes.values())
    return out


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer never joins what a single space divides, so a word with its leading space always
    has the same ids. They are kept for later texts, for ``KEPT`` words at a time. New words are encoded
    in lines of ``LINE_WORDS``, since a call for each costs more than its encoding.
    """

    KEPT = 200_000
    LINE_WORDS = 20

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.id_bytes = _id_bytes(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with a space and have no other white space at their ends, and how many each has."""
        lines = ["".join(words[i:i + self.LINE_WORDS]) for i in range(0, len(words), self.LINE_WORDS)]
        ids, _ = _encode_all(self.tokenizer, lines)
        ends = np.cumsum(self.id_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy())
        if not np.isin(word_ends, ends).all():  # the tokenizer changes texts before it encodes them
            return _encode_all(self.tokenizer, words)
        return ids, np.diff(np.searchsorted(ends, word_ends) + 1, prepend=0)

    def _codes(self, words: list[str]) -> np.ndarray:
        """The number of every word, after encoding those that are new."""
        if len(self.codes) > self.KEPT:
            self._forget()
        new = [w for w in words if w not in self.codes]
        inner = [w for w in new if " " + w.strip() == w != " "]
        other = [w for w in new if " " + w.strip() != w or w == " "]
        for own, (ids, lengths) in ((inner, self._encode_lines(inner)), (other, _encode_all(self.tokenizer, other))):
            self.codes.update(zip(own, range(len(self.codes), len(self.codes) + len(own))))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        texts = texts.fill_null("").cast(pa.large_string())
        loose = pc.match_substring_regex(texts, _LOOSE).to_numpy(zero_copy_only=False)
        whole, whole_lengths = _encode_all(self.tokenizer, texts.filter(pa.array(loose)).to_pylist())
        words = pc.split_pattern(texts.filter(pa.array(~loose)), " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = pc.list_flatten(words)
        first = np.zeros(len(flat), dtype=bool)
        first[np.cumsum(counts) - counts] = True
        spaced = pc.binary_join_element_wise(
            pc.if_else(pa.array(first), "", " ").cast(pa.large_string()), flat, pa.scalar("", pa.large_string()))
        coded = spaced.dictionary_encode()
        codes = self._codes(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts = np.cumsum(self.lengths) - self.lengths
        out = np.zeros(len(texts), dtype=np.int64)
        out[loose] = whole_lengths
        if len(codes):
            out[~loose] = np.add.reduceat(self.lengths[codes], np.cumsum(counts) - counts)
        joined = np.empty(int(out.sum()), dtype=np.uint32)
        place = np.cumsum(out) - out
        joined[_spread(place[~loose], out[~loose])] = self.ids[_spread(starts[codes], self.lengths[codes])]
        joined[_spread(place[loose], out[loose])] = whole
        return joined, out


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """The worker's encoder. It is kept between tasks, as every new one leaves memory behind."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer
    return Encoder(Tokenizer.from_str(tokenizer_json))


def _shard(folder: str, ids: list[np.ndarray], lengths: list[np.ndarray], wide: bool) -> str:
    name = f"ids-{uuid.uuid4().hex}.bin"
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
    trailer = np.array([len(offsets) - 1, 4 if wide else 2], dtype="<i8")
    _write(f"{folder}/{name}", [*(np.ascontiguousarray(x).tobytes() for x in ids), offsets.tobytes(), trailer.tobytes()])
    return name


def _shard_writer(folder: str, tokenizer_json: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        wide = encoder.tokenizer.get_vocab_size() > 1 << 16
        keys, ids, lengths, number = [], [], [], 0
        task = TaskContext.get().partitionId()

        def close() -> pa.RecordBatch:
            nonlocal keys, ids, lengths, number
            own = np.concatenate(keys)
            name = _shard(folder, ids, lengths, wide)
            out = pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([name] * len(own), pa.string()), pa.array(np.arange(len(own))),
                 pa.array(np.concatenate(lengths)), pa.array(np.full(len(own), task, dtype=np.int32)),
                 pa.array(np.full(len(own), number))],
                names=["key", "shard", "place", "n", "task", "number"])
            keys, ids, lengths, number = [], [], [], number + 1
            return out

        for batch in batches:
            for place in slices(batch.column(1)):
                part = batch.slice(*place)
                own = part.column(0).to_numpy(zero_copy_only=False)
                if sum(map(len, ids)) > SHARD_IDS:
                    yield close()
                found, counts = encoder.encode(part.column(1))
                ended = np.full(len(found) + len(own), END, dtype="<u4" if wide else "<u2")
                ended[_spread(np.cumsum(counts + 1) - counts - 1, counts)] = found
                keys.append(own)
                ids.append(ended)
                lengths.append(counts + 1)
        if keys:
            yield close()
    return write


def _slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of every key; keys the index was not built from get any slot, or -1."""
    out = np.full(len(keys), -1, dtype=np.int64)
    before = 0
    for level, bits in enumerate(levels):
        open_ = np.flatnonzero(out < 0)
        at = (mix(keys[open_] ^ _SALTS[level % 64]) % np.uint64(len(bits))).astype(np.int64)
        ranks = np.cumsum(bits) - 1
        hit = bits[at]
        out[open_[hit]] = before + ranks[at[hit]]
        before += int(bits.sum())
    return out


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit vectors of a minimal perfect hash over distinct keys: who is alone in a place stays there,
    the others go on to the next level."""
    levels, left = [], keys
    while len(left):
        size = np.uint64(2 * len(left) + 1)
        at = (mix(left ^ _SALTS[len(levels) % 64]) % size).astype(np.int64)
        alone = np.bincount(at, minlength=int(size)) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def _marks(keys: np.ndarray) -> np.ndarray:
    return (mix(keys * _SALTS[63]) >> np.uint64(32)).astype(np.uint32)


def _index_builder(folder: str):
    def build(group: tuple, rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_numpy().view(np.uint64)
        distinct = np.unique(keys)  # a key has a row for each shard that holds it
        levels = perfect_hash(distinct)
        slots = _slots(keys, levels)
        marks = np.empty(len(distinct), dtype=np.uint32)
        marks[slots] = _marks(keys)
        shards, codes = np.unique(np.array(rows.column("shard").to_pylist(), dtype=str), return_inverse=True)
        columns = {"shard": codes.astype(np.int32),
                   "place": rows.column("place").to_numpy(), "copies": rows.column("copies").to_numpy()}
        out = io.BytesIO()
        np.savez(out, shards=shards, sizes=np.array([len(b) for b in levels]),
                 bits=np.packbits(np.concatenate(levels)), marks=marks,
                 ends=np.cumsum(np.bincount(slots, minlength=len(distinct))),
                 **{name: values[np.argsort(slots, kind="stable")] for name, values in columns.items()})
        name = f"index-{group[0].as_py()}-{uuid.uuid4().hex}.npz"
        _write(f"{folder}/{name}", [out.getvalue()])
        return pa.table({"part": pa.array([group[0].as_py()], pa.int64()), "file": pa.array([name])})
    return build


def _finder(folder: str):
    def find(group: tuple, wanted: pa.Table) -> pa.Table:
        stored = np.load(io.BytesIO(_read(f"{folder}/{wanted.column('file')[0].as_py()}")))
        sizes = stored["sizes"]
        bits = np.unpackbits(stored["bits"], count=int(sizes.sum())).astype(bool)
        keys = wanted.column("key").to_numpy().view(np.uint64)
        slots = _slots(keys, np.split(bits, np.cumsum(sizes)[:-1]))
        known = slots >= 0
        known[known] = stored["marks"][slots[known]] == _marks(keys[known])
        ends = np.concatenate([[0], stored["ends"]])
        starts, counts = ends[slots[known]], np.diff(ends)[slots[known]]
        rows = _spread(starts, counts)
        return pa.table({"key": np.repeat(keys[known].view(np.int64), counts),
                         "shard": stored["shards"][stored["shard"][rows]].tolist(),
                         "place": stored["place"][rows], "copies": stored["copies"][rows]},
                        schema=pa.schema([("key", pa.int64()), ("shard", pa.string()), ("place", pa.int64()),
                                          ("copies", pa.int64())]))
    return find


def _payload_reader(folder: str):
    def read(group: tuple, wanted: pa.Table) -> pa.Table:
        data = _read(f"{folder}/{group[0].as_py()}")
        count, width = np.frombuffer(data, "<i8", 2, len(data) - 16)
        offsets = np.frombuffer(data, "<i8", count + 1, len(data) - 16 - 8 * (count + 1))
        ids = np.frombuffer(data, f"<u{width}", offsets[-1])
        copies = wanted.column("copies").to_numpy()
        places = _spread(wanted.column("place").to_numpy(), copies)
        return pa.table({
            "key": np.repeat(wanted.column("key").to_numpy(), copies), "shard": [group[0].as_py()] * len(places),
            "start": offsets[places], "n_tokens": offsets[places + 1] - offsets[places],
            "ids": pa.array([ids[offsets[p]:offsets[p + 1]].astype("<u4").tobytes() for p in places], pa.binary())})
    return read


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


class TokenStore:
    """A written store: its folder, the shards with their first position, and its index parts."""

    def __init__(self, folder: str, shards: DataFrame, parts: DataFrame, n_parts: int) -> None:
        self.folder, self.shards, self.parts, self.n_parts = folder, shards, parts, n_parts

    def get(self, keys: DataFrame) -> DataFrame:
        """``key, start, n_tokens, ids`` for every key of a column ``key`` that the store holds.

        ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
        """
        asked = (keys.select(F.coalesce("key", F.lit(NULL_KEY)).alias("key")).distinct()
                 .withColumn("part", _part(F.col("key"), self.n_parts)).join(self.parts, "part"))
        found = asked.groupBy("part").applyInArrow(
            _finder(self.folder), "key long, shard string, place long, copies long")
        rows = found.groupBy("shard").applyInArrow(
            _payload_reader(self.folder), "key long, shard string, start long, n_tokens long, ids binary")
        return rows.join(self.shards, "shard").select(
            F.when(F.col("key") != NULL_KEY, F.col("key")).alias("key"),
            (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                 text_col: str = "text") -> TokenStore:
    """Encode every text with a byte-level BPE tokenizer file and write ids and index below ``folder``."""
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    keyed = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_KEY)).alias("key"),
                             F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", F.xxhash64("text")]  # one key may have a large share of the rows
    ordered = keyed.repartitionByRange(2 * parts, *order).sortWithinPartitions(*order)
    places = write_table(ordered.mapInArrow(
        _shard_writer(folder, tokenizer_json), "key long, shard string, place long, n long, task int, number long"),
        f"{folder}/places")
    sums = places.groupBy("shard").agg(F.min("task").alias("task"), F.min("number").alias("number"),
                                       F.sum("n").alias("n"))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = write_table(sums.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                         f"{folder}/shards")
    keys = places.groupBy("key", "shard").agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    n_parts = max(1, places.count() // PART_KEYS)
    index = write_table(
        keys.withColumn("part", _part(F.col("key"), n_parts)).groupBy("part")
        .applyInArrow(_index_builder(folder), "part long, file string"), f"{folder}/parts")
    return TokenStore(folder, shards, index, n_parts)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column(3)], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write a store of all documents and read every one back through its index.

    Returns ``doc_id, start, n_tokens, ids_crc32``: where each document's ids begin in the whole
    sequence, how many there are with the closing id, and their checksum as 32-bit integers.
    """
    store = write_tokens(documents, tokenizer_path, run_dir(documents.sparkSession, "token_store"))
    return store.get(documents.select(F.col("doc_id").cast("long").alias("key"))).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_digests`` of the documents table, with the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return token_digests(load(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
