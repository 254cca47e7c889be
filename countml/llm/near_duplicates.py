"""Near-duplicate documents by min-max hashing, with exact confirmation of every link.

Each text is the set of its distinct five-word shingles. A signature keeps both
the smallest and the largest shingle hash under each permutation, so 64
permutations give 128 values, each of which agrees between two texts with the
probability of their Jaccard similarity. Bands of four values form buckets;
a pair at similarity 0.75 misses all 32 buckets about 5 times in a million.

Texts with equal sets are one class and enter the buckets once. What meets in
a bucket is first compared by sketches, one byte of each signature value, and
what agrees in far fewer values than similar texts do is told apart there. The
rest falls into clusters, and each text of a cluster is fetched and sent once to
be compared on its full shingle set. Only links that connect something new leave
a task: never all pairs. Buckets and clusters too large for one task are compared
in pairs of blocks. Links are contracted into components by alternating star steps.

An id that stands in several rows links the groups of all its texts. A row
without words is linked with nothing. A null doc_id is a document of its own,
whose component is null. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm import shingles
from countml.llm.repeated_passages import _marked as marked
from countml.sources.sinks import run_dir, ship_package, write_table
from countml.sources.tables import load

PERMUTATIONS = 64
BAND_VALUES = 4
PERCENT = 75  # least Jaccard similarity of a link, in percent
BLOCK_SHINGLES = 2_000_000  # shingles of a cluster that one side of a comparison holds
BLOCK_SKETCHES = 10_000  # sketches of a bucket that one side of a comparison holds
# Values of 128 that agree in the sketches of candidates. At similarity 0.75 they are 96 on average, and
# fewer than 72 about once in a million pairs.
LEAST_ALIKE = 72

_SIGNED = np.int64
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, sketch binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = shingles.constants(PERMUTATIONS, 3)
    for batch in (b.slice(*part) for b in batches for part in shingles.slices(b.column(1))):
        sets, offsets = shingles.distinct_sets(*shingles.shingle_hashes(batch.column(1)))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        starts = offsets[:-1][full]
        digests = np.zeros((2, len(sizes)), dtype=np.uint64)
        bands = np.zeros((len(full), PERMUTATIONS * 2 // BAND_VALUES), dtype=np.uint64)
        sketches = np.zeros((len(sizes), PERMUTATIONS * 2), dtype=np.uint8)
        if len(full):
            digests[0, full] = np.add.reduceat(shingles.mix(sets * factors[0]), starts)
            digests[1, full] = np.add.reduceat(shingles.mix(sets * factors[1]), starts)
            for i, factor in enumerate(factors):
                permuted = sets * factor
                for j, value in enumerate((np.minimum.reduceat(permuted, starts),
                                           np.maximum.reduceat(permuted, starts))):
                    band, place = divmod(2 * i + j, BAND_VALUES)
                    bands[:, band] += shingles.mix(value + np.uint64(place * 2 + 1)) * factors[place]
                    sketches[full, 2 * i + j] = shingles.mix(value) >> np.uint64(56)
            bands = shingles.mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
        ends = np.zeros(len(sizes) + 1, dtype=np.int32)
        ends[1:] = np.cumsum((sizes > 0) * bands.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes.astype(_SIGNED)), pa.array(digests[0].view(_SIGNED)),
             pa.array(digests[1].view(_SIGNED)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(_SIGNED))),
             pa.array([x.tobytes() for x in sketches], pa.binary())],
            names=["doc_id", "n_shingles", "digest", "digest2", "bands", "sketch"])


def signatures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size, set digest, bucket keys and sketch of every row."""
    ship_package(documents.sparkSession)
    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_signatures, _SIGNATURE_SCHEMA))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of candidate documents, as bytes; rows whose text is not the class's are left out."""
    factor = shingles.constants(1, 3)[0]
    for batch in (b.slice(*part) for b in batches for part in shingles.slices(b.column(1))):
        sets, offsets = shingles.distinct_sets(*shingles.shingle_hashes(batch.column(1)))
        out, keep = [], []
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = sets[a:b]
            digest = int(shingles.mix(own * factor).sum(dtype=np.uint64).view(_SIGNED)) if b > a else None
            if digest == batch.column(2)[i].as_py():
                keep.append(i)
                out.append(own.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(out, pa.binary()),
             batch.column(3).take(pa.array(keep, pa.int64()))], names=["rep", "shingles", "groups"])


def _spanning(count: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all items which a chain of near ones connects; ``near(i)`` lists those near item i.

    One item at a time is compared with all others. Two items in different
    components cannot both lie in the largest one, so only items outside it
    have to be compared: a group of mutual copies takes a single comparison.
    """
    component = np.arange(count)
    weight = np.ones(count, dtype=np.int64)
    compared = np.zeros(count, dtype=bool)
    links = []
    while True:
        open_ = np.flatnonzero(~compared & (component != weight.argmax()))
        if not len(open_):
            return links
        i = int(open_[0])
        compared[i] = True
        found = near(i)
        for other in np.unique(component[found]):
            if other != component[i]:
                links.append((i, int(found[component[found] == other][0])))
                weight[component[i]] += weight[other]
                weight[other] = 0
                component[component == other] = component[i]


def linking_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets which a chain of similar sets connects."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    present = np.zeros(codes.max() + 1, dtype=np.uint32)

    def near(i: int) -> np.ndarray:
        own = codes[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        common = np.add.reduceat(present[codes], starts).astype(np.int64)
        present[own] = 0
        return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

    return _spanning(len(sets), near)


def _links(reps: pa.ChunkedArray, pairs: list[tuple[int, int]]) -> pa.Table:
    reps = reps.to_numpy()
    return pa.table({"a": pa.array(reps[[i for i, _ in pairs]], pa.int64()),
                     "b": pa.array(reps[[j for _, j in pairs]], pa.int64())})


def _bucket_candidates(key: tuple, table: pa.Table) -> pa.Table:
    """Links between members of a bucket whose sketches and sizes allow them to be similar."""
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(table.num_rows, -1)
    sizes = table.column("n").to_numpy()

    def near(i: int) -> np.ndarray:
        fits = 100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])
        return np.flatnonzero(fits & (np.count_nonzero(sketches == sketches[i], axis=1) >= LEAST_ALIKE))

    return _links(table.column("rep"), _spanning(len(sizes), near))


def _cluster_links(key: tuple, table: pa.Table) -> pa.Table:
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("shingles")]
    return _links(table.column("rep"), linking_pairs(sets))


def _block_pairs(group: str, blocks: str) -> Column:
    """The pairs of blocks of its group that a row belongs to, so that any two rows meet in one pair."""
    own = F.pmod(F.xxhash64("digest"), F.col(blocks)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda j: F.struct(
        F.col(group).alias("group"), F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))


def _star(edges: DataFrame, large: bool, path: str) -> DataFrame:
    """One star step: hang the neighbours of every node on the smallest node next to it."""
    if large:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # the smallest neighbours are written first, so that the join below shuffles two plain
    # tables and Spark can split the partition of a node with very many neighbours
    least = write_table(around.groupBy("a").agg(F.min("b").alias("m"))
                        .select("a", F.least("a", "m").alias("m")), f"{path}/least")
    joined = around.join(least, "a")
    if large:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return write_table(out.filter("a <> b").distinct(), f"{path}/edges")


def components(edges: DataFrame, path: str) -> DataFrame:
    """``node, component``: every node of an edge table ``a, b`` with the smallest node it reaches."""
    state, step = None, 0
    while True:
        edges = _star(_star(edges, True, f"{path}/{step}-large"), False, f"{path}/{step}-small")
        step += 1
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row; ``kept`` marks each component's smallest id."""
    spark = documents.sparkSession
    path = run_dir(spark, "near_duplicates")
    sig = write_table(signatures(documents, id_col, text_col), f"{path}/signatures")
    digest = [F.when(F.col("n_shingles") > 0, F.col(c)).otherwise(F.xxhash64("doc_id", F.lit(i))).alias(c)
              for i, c in enumerate(("digest", "digest2"))]
    rows = sig.filter("doc_id IS NOT NULL").select("doc_id", "n_shingles", *digest)
    classes = write_table(
        sig.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest", "digest2")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
             F.first("sketch").alias("sketch")),
        f"{path}/classes")
    entries = classes.select("rep", "digest", F.explode("bands").alias("bucket"))
    # buckets of the same members repeat; one of them is enough
    buckets = (entries.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("digest")).alias("who"))
               .filter("members > 1").groupBy("who", "members").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("members") / BLOCK_SKETCHES).cast("int").alias("blocks")))
    buckets = write_table(buckets, f"{path}/buckets")
    met = write_table(entries.join(buckets, "bucket").select(
        "rep", F.explode(_block_pairs("bucket", "blocks")).alias("g")).select("rep", "g.*"), f"{path}/met")
    candidates = (met.join(classes.select("rep", "n", "sketch"), "rep").groupBy("group", "low", "high")
                  .applyInArrow(_bucket_candidates, "a long, b long"))
    candidates = write_table(candidates.distinct(), f"{path}/candidates")
    clusters = write_table(
        components(candidates, f"{path}/clusters")
        .select(F.col("node").alias("rep"), F.col("component").alias("cluster")), f"{path}/members")
    members = clusters.union(clusters.select("cluster", "cluster").distinct()).join(
        classes.select("rep", "digest", "n"), "rep")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = write_table(members.join(sizes, "cluster").select(
        F.col("rep").alias("doc"), "digest", _block_pairs("cluster", "blocks").alias("groups")), f"{path}/wanted")
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = marked(texts, wanted).filter("maybe").join(wanted, "doc").select("doc", "text", "digest", "groups")
    sets = texts.mapInArrow(
        _sets, "rep long, shingles binary, groups array<struct<group: long, low: int, high: int>>")
    links = (sets.select("rep", "shingles", F.explode("groups").alias("g"))
             .select("rep", "shingles", "g.*").groupBy("group", "low", "high")
             .applyInArrow(_cluster_links, "a long, b long"))
    # an id with several texts links the classes of all of them
    several = rows.groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).filter("x <> y")
    own_texts = (rows.join(several, "doc_id").join(classes, ["digest", "digest2"])
                 .select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    links = write_table(links.union(own_texts).filter("a <> b").distinct(), f"{path}/links")
    reached = components(links, f"{path}/components")
    component = write_table(
        classes.join(reached, classes["rep"] == reached["node"], "left")
        .select("digest", "digest2", F.coalesce("component", "rep").alias("component_id")), f"{path}/result")
    found = rows.join(component, ["digest", "digest2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = sig.filter("doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(nameless).withColumn("kept", F.expr("doc_id <=> component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document."""
    return near_duplicates(load(spark, data_dir, "documents"))
