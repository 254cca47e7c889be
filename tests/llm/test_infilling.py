"""Fill-in-the-middle outputs against a cut made unit by unit, and turned back into their texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from countml.llm import infilling

SCHEMA = "doc_id long, text string, form int, output string"


def expected(key, text):
    """The output, made by walking over the units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def texts():
    # made-up texts with odd characters, marks and pieces of marks
    odd = [None, "", " ", "a", "\n\n", "naïve café 漢字 😀 é", "has <S> inside", "ends with <", "<S", "P> <P", "x" * 999]
    return odd + [f"Text {i}, with {'more ' * (i % 9)}words\tand <lines>\n" for i in range(300)]


def test_outputs_match_and_are_restored(spark, texts):
    rows = [(i, t, 0, None) for i, t in enumerate(texts)] + [(None, "no id", 0, None), (20, texts[20], 0, None)]
    got = infilling.infill(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = got.withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, [(r[0], *r[1:6], r.restored) for r in got])) == sorted(
        map(str, [(i, *expected(i, t or ""), t or "") for i, t, _, _ in rows]))
    forms = [r.form for r in got]
    assert min(forms.count(f) for f in ("plain", "psm", "spm")) > 10


def test_long_texts_are_matched_in_pieces(monkeypatch):
    text = "words, and more: " * 50 + "x" * 200 + " end"
    whole = infilling.unit_ends(text)
    monkeypatch.setattr(infilling, "PIECE", 37)
    assert infilling.unit_ends(text) == whole and whole[-1] == len(text)


def test_empty_table(spark):
    assert infilling.infill(spark.createDataFrame([], SCHEMA)).count() == 0
