"""Fill-in-the-middle texts: a document is cut into prefix, middle and suffix and put in a new order.

A text is a row of units: runs of the letters A-Z and a-z, and single other characters. One match of
a repeated group keeps the end of every repetition, so it gives the number of units and both cuts at
once. The cuts and the order are drawn from a checksum of the seed and the document's id, so they do
not depend on partitions or retries.

Forms: ``psm`` writes prefix, suffix, middle, each after its mark; ``spm`` writes suffix, prefix,
middle; ``plain`` is the text as it is. Texts that hold a mark stay plain, so every output can be
turned back into its text (``restore``). A null text is empty and plain, and a null id counts as an
empty one. Rows that repeat an id are cut by the same draws.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.shingles import slices
from countml.sources.sinks import ship_package
from countml.sources.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # of documents that keep their order
SPM_PERCENT = 20  # of the others that begin with the suffix
PIECE = 250_000  # characters matched at a time; a match needs about 110 bytes for each

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")
_MARK = regex.compile("|".join((PREFIX, SUFFIX, MIDDLE)))


def unit_ends(text: str) -> list[int]:
    """Where each unit of the text ends. Longer texts are matched in pieces that end with a unit."""
    if len(text) <= PIECE:
        return _UNITS.fullmatch(text).ends(1)
    ends, at = [], 0
    while at < len(text):
        border = _OTHER.search(text, at + PIECE - 1)
        upto = border.end() if border else len(text)
        ends += _UNITS.fullmatch(text, at, upto).ends(1)
        at = upto
    return ends


def _infill(seed: int, text: str, key: int | None) -> tuple:
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, order, kind = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or order % 100 >= 100 - PLAIN_PERCENT or _MARK.search(text):
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = (ends[k - 1] if k else 0 for k in (low, high))
    prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
    form = "spm" if kind % 100 < SPM_PERCENT else "psm"
    halves = suffix + prefix if form == "spm" else prefix + suffix
    return n, form, a, b - a, halves + MIDDLE + text[a:b]


def infill(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``n`` counts units; the lengths count characters and are null for plain texts.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(*part) for b in batches for part in slices(b.column(1))):
            rows = [_infill(seed, text or "", key) for key, text in zip(*(c.to_pylist() for c in batch.columns))]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, _MARK.pattern, -1)  # an empty piece before the first mark, then three texts
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and form of every document, with checksums of its output and of the text restored from it."""
    rows = infill(load(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
