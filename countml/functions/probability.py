"""Arithmetic on probability rows held as one column per class.

Every function builds a Spark SQL expression, so whole-stage code generation
fuses it into the scan that feeds it; no Python runs per row. A "row" below
is the list of class columns of one prediction row.

Arguments are SQL expressions given as text (a plain column name is one) and
results are ``Column`` objects. Building an expression from text costs one
call into the JVM, where composing it from ``Column`` operators costs one call
per operator; over ~100 feature columns that difference is seconds of driver
time per job. The ``*_sql`` forms return the text itself for further
composition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from countml.constants import EPS

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def q(x: str) -> str:
    """SQL text for an expression; a bare column name is quoted."""
    return f"`{x}`" if _NAME.match(x) else f"({x})"


def num(x: float) -> str:
    """A double literal."""
    return f"{float(x)!r}D"


def expr(text: str, name: str | None = None) -> Column:
    return F.expr(f"{text} AS `{name}`" if name else text)


def exprs(texts: list[str], names: list[str]) -> list[Column]:
    return [expr(t, n) for t, n in zip(texts, names)]


def balanced(op, items: list):
    """Combine many terms pairwise so the expression tree stays log-deep.

    A left-deep chain over ~100 columns makes every later analysis and
    optimisation pass over the plan markedly slower.
    """
    items = list(items)
    if not items:
        raise ValueError("nothing to combine")
    while len(items) > 1:
        items = [op(items[i], items[i + 1]) if i + 1 < len(items) else items[i]
                 for i in range(0, len(items), 2)]
    return items[0]


def sum_sql(terms: list[str]) -> str:
    """Sum of terms. Short sums (a probability row) add left to right, the order a
    reader expects and the one that fixes the last bits near 0 and 1; long sums
    (feature rows) are balanced so the expression tree stays shallow."""
    items = [q(t) for t in terms]
    if len(items) <= 16:
        out = items[0]
        for t in items[1:]:
            out = f"({out} + {t})"
        return out
    return balanced(lambda a, b: f"({a} + {b})", items)


def row_sum(cols: list[str]) -> Column:
    return F.expr(sum_sql(cols))


def clip_sql(x: str, lo: float, hi: float) -> str:
    return f"IF({q(x)} IS NULL, NULL, least(greatest({q(x)}, {num(lo)}), {num(hi)}))"


def clip(x: str, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; a null stays null (never becomes a bound)."""
    return F.expr(clip_sql(x, lo, hi))


def normalize_sql(cols: list[str], eps: float = EPS, denominator: str = "floored") -> list[str]:
    if denominator == "floored":
        floored = [f"greatest({q(c)}, {num(eps)})" for c in cols]
        total = sum_sql(floored)
        return [f"least(greatest({f} / {total}, {num(eps)}), {num(1.0 - eps)})" for f in floored]
    if denominator == "raw":
        total = sum_sql(cols)
        return [f"IF({total} != 0D, least(greatest({q(c)}, {num(eps)}), {num(1.0 - eps)}) / {total}, NULL)"
                for c in cols]
    raise ValueError(f"unknown denominator {denominator!r}; use 'floored' or 'raw'")


def normalize(cols: list[str], eps: float = EPS, denominator: str = "floored") -> list[Column]:
    """Turn a row of scores into probabilities.

    ``floored`` (default): floor each score at ``eps``, divide by the sum of the
    floored scores, clip to [eps, 1 - eps]; an all-zero row becomes uniform.
    ``raw``: clip each score to [eps, 1 - eps] and divide by the unclipped row
    sum, the literal arithmetic of older scripts; a zero sum gives null.
    """
    return [F.expr(t) for t in normalize_sql(cols, eps, denominator)]


def normalized_frame(df, keep: list[str], cols: list[str], eps: float = EPS, out: list[str] | None = None):
    """``df`` with ``cols`` normalised (floored form), the row sum staged as its own column.

    Staging keeps each output column a single division by a shared sum, so
    chained normalisations (sharpening) stay small enough for code generation.
    """
    out = out or cols
    floored = df.select(*keep, *[expr(f"greatest({q(c)}, {num(eps)})", o) for c, o in zip(cols, out)])
    summed = floored.select(*keep, *out, expr(sum_sql(out), "_total"))
    return summed.select(*keep, *[expr(f"least(greatest({q(o)} / `_total`, {num(eps)}), {num(1.0 - eps)})", o)
                                  for o in out])


def sharpened_frame(df, keep: list[str], cols: list[str], exponent: float, eps: float = EPS):
    """``df`` with ``cols`` replaced by normalize(normalize(row) ** exponent), staged."""
    once = normalized_frame(df, keep, cols, eps)
    powered = once.select(*keep, *[expr(f"pow({q(c)}, {num(exponent)})", c) for c in cols])
    return normalized_frame(powered, keep, cols, eps)


def threshold_marks(cols: list[str], eps: float = EPS) -> list[Column]:
    """1 where the normalised probability is strictly above one half, else 0."""
    return [F.expr(f"CAST({p} > 0.5D AS INT)") for p in normalize_sql(cols, eps)]


def best_marks_sql(cols: list[str]) -> list[str]:
    top = f"greatest({', '.join(q(c) for c in cols)})"
    return [f"CAST({q(c)} = {top} AS INT)" for c in cols]


def best_marks(cols: list[str]) -> list[Column]:
    """1 in every cell equal to the row maximum (all ties marked), else 0."""
    return [F.expr(t) for t in best_marks_sql(cols)]


def argmax_first_sql(cols: list[str]) -> str:
    top = f"greatest({', '.join(q(c) for c in cols)})"
    cases = " ".join(f"WHEN {q(c)} = {top} THEN {i}" for i, c in enumerate(cols))
    return f"CASE {cases} END"


def argmax_first(cols: list[str]) -> Column:
    """0-based position of the row maximum, the first position on ties."""
    return F.expr(argmax_first_sql(cols))


def safe_log_sql(x: str, limit: float = 500.0, eps: float = EPS) -> str:
    # greatest() skips nulls, so keep a null score null explicitly
    return (f"IF({q(x)} IS NULL, NULL, least(greatest(ln(greatest({q(x)}, {num(eps)})), "
            f"{num(-limit)}), {num(limit)}))")


def safe_log(x: str, limit: float = 500.0, eps: float = EPS) -> Column:
    """ln(max(x, eps)) clipped to [-limit, limit]; nulls stay null."""
    return F.expr(safe_log_sql(x, limit, eps))


def signed_log_error_sql(y: str, p: str, eps: float = EPS) -> str:
    d = f"({q(y)} - {q(p)})"
    return f"signum({d}) * log1p(least(greatest(abs({d}), {num(eps)}), {num(1.0 - eps)}))"


def signed_log_error(y: str, p: str, eps: float = EPS) -> Column:
    """sign(y - p) * ln(1 + clip(|y - p|, eps, 1 - eps)); zero when y equals p."""
    return F.expr(signed_log_error_sql(y, p, eps))


def pick_sql(cols: list[str], index: str) -> str:
    """The value at a 0-based column index computed per row."""
    return f"element_at(array({', '.join(q(c) for c in cols)}), CAST({q(index)} + 1 AS INT))"


def pick(cols: list[str], index: str) -> Column:
    return F.expr(pick_sql(cols, index))


def indicator_sql(index: str, k: int) -> list[str]:
    """One-hot doubles for a 0-based class code."""
    return [f"IF({q(index)} = {j}, 1D, 0D)" for j in range(k)]
