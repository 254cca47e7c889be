"""Feed-forward networks: scoring stored weights and data-parallel training.

A network is a list of fully connected layers, each with a weight matrix, an
optional bias and an activation (``sigmoid``, ``steep_sigmoid`` with a slope,
``linear``, ``softmax`` or ``relu``). Weights are model parameters, bounded by
the network's size and never by the data, so they travel to executors as a
broadcast and come back as sums.

Scoring is one matrix product per layer and Arrow batch (``mapInPandas``);
it never shuffles.

Training works on blocks of about 2,000 rows that are packed once. What a block
adds depends on its rows alone, never on the partition it lies in, and sums go
to the driver through a tree, so they stay as small as the networks.

Every block runs mini-batch steps from common weights, and the driver averages
weights and optimiser state over all blocks (iterative parameter mixing, McDonald
et al., 2010). Random numbers are drawn by (seed or epoch, exchange, block), so a
retried task repeats itself.

* ``fit_networks`` trains many networks in the same passes over the rows, one pass
  an epoch, and stops each by its own validation error, epoch by epoch.
* ``fit_exact`` trains one network by second-order steps on exact sums over all rows, so
  large tables need no more passes than small ones.
* ``fit_dropout`` trains a rectifier network with dropout by ADADELTA steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countml.constants import EPS, PATIENCE_EPOCHS, STEEP_SIGMOID_SLOPE
from countml.operators.solver import add_up, minimise, summed
from countml.sources.sinks import cut_lineage, ship_package

ACTIVATIONS = ("sigmoid", "steep_sigmoid", "linear", "softmax", "relu")


@dataclass
class Layer:
    weights: np.ndarray  # (inputs, units)
    bias: np.ndarray | None  # (units,) or None when no bias feeds the layer
    activation: str
    slope: float = 1.0


@dataclass
class Network:
    layers: list[Layer]

    @property
    def sizes(self) -> list[int]:
        return [self.layers[0].weights.shape[0]] + [lay.weights.shape[1] for lay in self.layers]

    def flat(self) -> np.ndarray:
        parts = []
        for lay in self.layers:
            parts.append(lay.weights.ravel())
            if lay.bias is not None:
                parts.append(lay.bias)
        return np.concatenate(parts)

    def with_flat(self, vec: np.ndarray) -> Network:
        out, at = [], 0
        for lay in self.layers:
            n = lay.weights.size
            w = vec[at:at + n].reshape(lay.weights.shape)
            at += n
            b = None
            if lay.bias is not None:
                b = vec[at:at + lay.bias.size].copy()
                at += lay.bias.size
            out.append(Layer(w.copy(), b, lay.activation, lay.slope))
        return Network(out)


def _act(z: np.ndarray, kind: str, slope: float) -> np.ndarray:
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.maximum(z, -700)))
    if kind == "steep_sigmoid":
        return 1.0 / (1.0 + np.exp(-np.maximum(slope * z, -700)))
    if kind == "linear":
        return z
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "softmax":
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)
    raise ValueError(f"unknown activation {kind!r}")


def _dact(a: np.ndarray, kind: str, slope: float) -> np.ndarray | float:
    if kind == "sigmoid":
        return a * (1.0 - a)
    if kind == "steep_sigmoid":
        return slope * a * (1.0 - a)
    if kind == "linear":
        return 1.0
    if kind == "relu":
        return (a > 0).astype(a.dtype)
    raise ValueError(f"no derivative for {kind!r}")


def forward(net: Network, x: np.ndarray, drop: tuple[float, float] | None = None,
            rng: np.random.Generator | None = None) -> list[np.ndarray]:
    """Activations of every layer (input first); ``drop`` = (input, hidden) dropout rates."""
    outs = [x]
    h = x
    if drop and drop[0] > 0:
        h = h * (rng.random(h.shape, dtype=np.float32) >= drop[0]) / (1.0 - drop[0])
        outs[0] = h
    last = len(net.layers) - 1
    for i, lay in enumerate(net.layers):
        z = h @ lay.weights
        if lay.bias is not None:
            z = z + lay.bias
        h = _act(z, lay.activation, lay.slope)
        if drop and i < last and drop[1] > 0:
            h = h * (rng.random(h.shape, dtype=np.float32) >= drop[1]) / (1.0 - drop[1])
        outs.append(h)
    return outs


def score(net: Network, x: np.ndarray) -> np.ndarray:
    return forward(net, x)[-1]


# How far outputs lie from what is wanted, by name or as a function of arrays (wanted, outputs), one row
# per example. A function is sent to the tasks, so it must not hold on to a session or a table.
ErrorFunction = str | Callable[[np.ndarray, np.ndarray], np.ndarray]


def error_signal(y: np.ndarray, p: np.ndarray, kind: ErrorFunction) -> np.ndarray:
    """Output error: ``diff`` is y - p; ``signed_log`` is sign(y-p) ln(1 + |y-p|); a function is called."""
    if callable(kind):
        if p.ndim > y.ndim:  # outputs of several networks
            return np.stack([error_signal(y, one, kind) for one in p])
        error = np.asarray(kind(y, p), dtype=np.float64)
        if error.shape != p.shape:
            raise ValueError(f"the error function turned outputs of shape {p.shape} into errors of shape {error.shape}")
        return error
    d = y - p
    if kind == "diff":
        return d
    if kind == "signed_log":
        return np.sign(d) * np.log1p(np.clip(np.abs(d), 1e-15, 1 - 1e-15))
    raise ValueError(f"unknown error function {kind!r}")


def gradients(net: Network, outs: list[np.ndarray], y: np.ndarray, kind: ErrorFunction) -> list[tuple]:
    """Gradients of the loss whose output error is ``error_signal`` (per mini-batch mean)."""
    p = outs[-1]
    last = net.layers[-1]
    if last.activation == "softmax":
        delta = -error_signal(y, p, kind)  # with y - p, the gradient of cross-entropy
    else:
        delta = -error_signal(y, p, kind) * _dact(p, last.activation, last.slope)
    delta /= y.shape[0]
    grads = [None] * len(net.layers)
    for i in range(len(net.layers) - 1, -1, -1):
        lay = net.layers[i]
        gw = outs[i].swapaxes(-1, -2) @ delta
        gb = delta.sum(axis=-2) if lay.bias is not None else None
        grads[i] = (gw, gb)
        if i > 0:
            prev = net.layers[i - 1]
            delta = (delta @ lay.weights.swapaxes(-1, -2)) * _dact(outs[i], prev.activation, prev.slope)
    return grads


@dataclass
class DropoutConfig:
    """How a dropout network's weights are updated, by ADADELTA steps."""

    batch_size: int = 16
    rho: float = 0.99
    epsilon: float = 1e-8
    l1: float = 1e-5
    l2: float = 1e-5
    max_norm_sq: float = 10.0  # cap on each unit's squared incoming weights
    dropout: tuple[float, float] = (0.05, 0.5)  # (input, hidden)
    samples_per_exchange: int = 2_000


def _flat_grads(net: Network, grads: list[tuple]) -> np.ndarray:
    parts = []
    for lay, (gw, gb) in zip(net.layers, grads):
        parts.append(gw.ravel())
        if lay.bias is not None:
            parts.append(gb)
    return np.concatenate(parts)


def _views(net: Network, flat: np.ndarray) -> Network:
    """A network whose weights and biases are views into one flat vector (no copies)."""
    layers, at = [], 0
    for lay in net.layers:
        n = lay.weights.size
        w = flat[at:at + n].reshape(lay.weights.shape)
        at += n
        b = None
        if lay.bias is not None:
            b = flat[at:at + lay.bias.size]
            at += lay.bias.size
        layers.append(Layer(w, b, lay.activation, lay.slope))
    return Network(layers)


def local_steps(net: Network, state: np.ndarray, x: np.ndarray, y: np.ndarray, cfg: DropoutConfig,
                samples: int, rng: np.random.Generator) -> np.ndarray:
    """Run mini-batch steps over ``samples`` rows drawn in shuffled passes.

    ``state`` holds the weights and the running squares of gradients and steps. The layers are views
    into flat vectors updated in place, so a step allocates only the activations and the gradient.
    """
    theta, squares, steps = state = state.copy()
    cur = _views(net, theta)
    g = np.zeros_like(theta)
    grad = _views(net, g)
    done = 0
    while done < samples:
        order = rng.permutation(len(x))
        for start in range(0, len(x), cfg.batch_size):
            idx = order[start:start + cfg.batch_size]
            outs = forward(cur, x[idx], cfg.dropout, rng)
            for lay, (gw, gb) in zip(grad.layers, gradients(cur, outs, y[idx], "diff")):
                lay.weights[...] = gw
                if lay.bias is not None:
                    lay.bias[...] = gb
            _adadelta(theta, squares, steps, g, cfg)
            _cap_norms(net, theta, cfg.max_norm_sq)
            done += len(idx)
            if done >= samples:
                break
    return state


STEP_PIECE = 32_768  # weights, whose numbers all stay in a core's cache


def _adadelta(theta: np.ndarray, squares: np.ndarray, steps: np.ndarray, g: np.ndarray, cfg: DropoutConfig) -> None:
    """One step of all weights in place, piece by piece, as memory is far slower than the arithmetic."""
    spare = np.empty((2, min(STEP_PIECE, len(theta))), theta.dtype)
    for at in range(0, len(theta), STEP_PIECE):
        w, sq, st, d = (a[at:at + STEP_PIECE] for a in (theta, squares, steps, g))
        a, b = spare[:, :len(w)]
        np.multiply(w, cfg.l2, out=a)
        np.sign(w, out=b)
        b *= cfg.l1
        a += b
        d += a
        np.multiply(d, 1 - cfg.rho, out=a)
        a *= d
        sq *= cfg.rho
        sq += a
        np.add(st, cfg.epsilon, out=a)
        np.add(sq, cfg.epsilon, out=b)
        a /= b
        np.sqrt(a, out=a)
        a *= d  # the step
        w -= a
        np.multiply(a, 1 - cfg.rho, out=b)
        b *= a
        st *= cfg.rho
        st += b


def _cap_norms(net: Network, theta: np.ndarray, cap: float) -> np.ndarray:
    at = 0
    for lay in net.layers:
        n = lay.weights.size
        w = theta[at:at + n].reshape(lay.weights.shape)
        squares = np.einsum("ij,ij->j", w, w)
        over = squares > cap
        if over.any():
            w[:, over] *= np.sqrt(cap / squares[over])
        at += n + (lay.bias.size if lay.bias is not None else 0)
    return theta


def init_network(sizes: list[int], activations: list[str], slopes: list[float], seed: int,
                 bias: list[bool] | None = None) -> Network:
    rng = np.random.default_rng(seed)
    layers = []
    for i in range(len(sizes) - 1):
        fan_in, fan_out = sizes[i], sizes[i + 1]
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        w = rng.uniform(-limit, limit, size=(fan_in, fan_out))
        b = np.zeros(fan_out) if (bias is None or bias[i]) else None
        layers.append(Layer(w, b, activations[i], slopes[i]))
    return Network(layers)


# ---------------------------------------------------------------------------
# Spark side


def network_from_rows(rows: list[dict], n_inputs: int) -> Network:
    """Assemble a network from its weight-table rows (layer, unit, activation, slope, bias, weights)."""
    layers = []
    by_layer: dict[int, list[dict]] = {}
    for r in rows:
        by_layer.setdefault(int(r["layer"]), []).append(r)
    prev = n_inputs
    for li in sorted(by_layer):
        units = sorted(by_layer[li], key=lambda r: int(r["unit"]))
        w = np.array([list(u["weights"]) for u in units], dtype=np.float64).T.reshape(prev, len(units))
        has_bias = any(u["bias"] is not None for u in units)
        b = np.array([float(u["bias"] or 0.0) for u in units]) if has_bias else None
        kind = units[0]["activation"]
        slope = float(units[0]["slope"]) if units[0]["slope"] is not None else (
            STEEP_SIGMOID_SLOPE if kind == "steep_sigmoid" else 1.0)
        layers.append(Layer(w, b, kind, slope))
        prev = len(units)
    return Network(layers)


def network_rows(net: Network, name: str) -> list[tuple]:
    """Weight-table rows of a network: (network, layer, unit, activation, slope, bias, weights)."""
    out = []
    for li, lay in enumerate(net.layers, start=1):
        slope = float(lay.slope) if lay.activation == "steep_sigmoid" else None
        for u in range(lay.weights.shape[1]):
            bias = float(lay.bias[u]) if lay.bias is not None else None
            out.append((name, li, u, lay.activation, slope, bias, [float(x) for x in lay.weights[:, u]]))
    return out


WEIGHT_SCHEMA = T.StructType([
    T.StructField("network", T.StringType()), T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()), T.StructField("activation", T.StringType()),
    T.StructField("slope", T.DoubleType()), T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def score_rows(df: DataFrame, net: Network, columns: list[str], keep: list[str],
               out: str = "outputs") -> DataFrame:
    """Append the network's output vector for every row (one matmul per layer and batch)."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)
    schema = T.StructType([df.schema[k] for k in keep] + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            y = score(model, pdf[columns].to_numpy(dtype=np.float64))
            res = pdf[keep].copy()
            res[out] = list(y)
            yield res

    casts = [F.expr(f"CAST(`{c}` AS DOUBLE) AS `{c}`") for c in columns]
    return df.select(*keep, *casts).mapInPandas(run, schema)


def score_rows_many(df: DataFrame, nets: dict[str, Network], columns: list[str],
                    keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``network, *keep, outputs`` for every network and row, in one pass over the rows."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(nets)
    schema = T.StructType([T.StructField("network", T.StringType()), *[df.schema[k] for k in keep],
                           T.StructField("outputs", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64)
            for name, model in models.items():
                yield pd.DataFrame({"network": name, **{k: pdf[k] for k in keep}, "outputs": list(score(model, x))})

    casts = [F.expr(f"CAST(`{c}` AS DOUBLE) AS `{c}`") for c in columns]
    return df.select(*keep, *casts).mapInPandas(run, schema)


def output_columns(df: DataFrame, out: str, names: list[str]) -> list:
    return [F.col(out)[i].alias(n) for i, n in enumerate(names)]


BLOCK_ROWS = 2_000  # on average


@dataclass
class Blocks:
    """Training rows packed into blocks: ``block, draw, label, x``, the last three as arrays' bytes."""

    rdd: object
    n_rows: int
    n_blocks: int


def pack_blocks(rows: DataFrame, columns: list[str], seed: int = 1) -> Blocks:
    """Pack ``id, label_idx, *columns`` by a hash of the whole row, and checkpoint the blocks.

    They are also kept as Python reads them, since turning a table's rows into Python objects in every pass
    takes far longer than most passes.

    Each core gets as many blocks as any other, or one less, since a pass over them waits for the last core.
    ``draw`` is the id's number in [0, 1) that decides whether the row is held out.
    """
    ship_package(rows.sparkSession)
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("no training rows")
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keyed = rows.select(
        F.xxhash64("id", "label_idx", *columns).alias("key"), draw.alias("draw"), "label_idx",
        F.expr(f"array({', '.join(f'CAST(`{c}` AS DOUBLE)' for c in columns)})").alias("x"))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key", kind="stable")
        return pd.DataFrame({
            "block": [int(pdf["block"].iloc[0])], "draw": [pdf["draw"].to_numpy(np.float64).tobytes()],
            "label": [pdf["label_idx"].to_numpy(np.int64).tobytes()],
            "x": [np.stack(pdf["x"].to_numpy()).astype(np.float64).tobytes()]})

    packed = (keyed.withColumn("block", F.pmod("key", F.lit(n_blocks))).groupBy("block")
              .applyInPandas(pack, "block long, draw binary, label binary, x binary"))
    parts = min(n_blocks, rows.sparkSession.sparkContext.defaultParallelism)
    table = cut_lineage(packed.repartitionById(parts, F.expr(f"CAST(block % {parts} AS INT)")))
    return Blocks(table.rdd.map(Row.asDict).persist(StorageLevel.MEMORY_AND_DISK), n_rows, n_blocks)


def _unpack(row, net: Network, target: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's draws, inputs and wanted outputs: class indicators, or the class code itself."""
    draw, label = np.frombuffer(row["draw"], np.float64), np.frombuffer(row["label"], np.int64)
    x = np.frombuffer(row["x"], np.float64).reshape(len(draw), -1)
    y = label.astype(np.float64).reshape(-1, 1) if target == "code" else np.eye(net.sizes[-1])[label]
    return draw, x, y


@dataclass
class Member:
    """A network to train: its first weights and how to train it."""

    network: Network
    max_epochs: int
    validation_share: float = 0.0  # of ids; 0 trains on all rows for all epochs
    error_fn: ErrorFunction = "diff"


@dataclass
class FitResult:
    network: Network
    best_epoch: int
    history: list[float] = field(default_factory=list)  # validation error before every epoch


def _alike(members: list[Member]) -> list[list[int]]:
    """Numbers of the members whose networks differ in their weights only and have the same error function."""
    groups: dict[tuple, list[int]] = {}
    for i, m in enumerate(members):
        layers = tuple((lay.weights.shape, lay.bias is None, lay.activation, lay.slope) for lay in m.network.layers)
        error_fn = m.error_fn if isinstance(m.error_fn, str) else id(m.error_fn)
        groups.setdefault((layers, m.validation_share, error_fn), []).append(i)
    return list(groups.values())


def _stacked(net: Network, flat: np.ndarray) -> Network:
    """Networks of the same form as one: views into ``flat``, which has a row of weights for each."""
    layers, at = [], 0
    for lay in net.layers:
        w = flat[:, at:at + lay.weights.size].reshape(-1, *lay.weights.shape)
        at += lay.weights.size
        b = None
        if lay.bias is not None:
            b = flat[:, None, at:at + lay.bias.size]
            at += lay.bias.size
        layers.append(Layer(w, b, lay.activation, lay.slope))
    return Network(layers)


def _adam_epoch(net: Network, states: np.ndarray, x: np.ndarray, y: np.ndarray, error_fn: ErrorFunction,
                learning_rate: float, batch_size: int, rng: np.random.Generator) -> np.ndarray:
    """One shuffled pass of mini-batch steps for networks of the same form.

    ``states`` has a row for each: weights, both moments and the number of steps, which is the same for all.
    """
    steps = states[0, -1]
    theta, first, second = states[:, :-1].reshape(len(states), 3, -1).swapaxes(0, 1).copy()
    g, a = np.empty_like(theta), np.empty_like(theta)
    cur, grad = _stacked(net, theta), _stacked(net, g)
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    for start in range(0, len(x), batch_size):
        wanted = y[start:start + batch_size]
        outs = forward(cur, x[start:start + batch_size])
        for lay, (gw, gb) in zip(grad.layers, gradients(cur, outs, wanted, error_fn)):
            lay.weights[...] = gw
            if lay.bias is not None:
                lay.bias[:, 0] = gb
        steps += 1
        np.subtract(g, first, out=a)
        a *= 0.1
        first += a
        np.multiply(g, g, out=a)
        a -= second
        a *= 0.001
        second += a
        np.multiply(second, 1 / (1 - 0.999 ** steps), out=a)
        np.sqrt(a, out=a)
        a += 1e-8
        np.divide(first, a, out=a)
        a *= learning_rate / (1 - 0.9 ** steps)
        theta -= a
    return np.concatenate([theta, first, second, np.full((len(states), 1), steps)], axis=1)


def _held_out_error(y: np.ndarray, outputs: np.ndarray, target: str) -> np.ndarray:
    """What early stopping watches, for each network: log loss of the outputs as probabilities, or squared error of codes."""
    if target == "code":
        return ((y - outputs) ** 2).sum(axis=(-2, -1))
    p = np.clip(outputs, EPS, 1.0)
    return -np.log((p * y).sum(axis=-1) / p.sum(axis=-1)).sum(axis=-1)


def _epoch(members: list[Member], shared, target: str, learning_rate: float, batch_size: int, epoch: int):
    """Per partition, for all members end to end: states times rows, rows, validation error and rows.

    Members that are alike take their steps together, as small networks cost more to call than to compute.
    """
    def run(rows: Iterator) -> Iterator[np.ndarray]:
        total, groups = None, _alike(members)
        for row in rows:
            parts = [None] * len(members)
            for group in groups:
                member, states = members[group[0]], np.stack([shared.value[i] for i in group])
                draw, x, y = _unpack(row, member.network, target)
                held = draw < member.validation_share
                nets = _stacked(member.network, states[:, :states.shape[1] // 3])
                errors = _held_out_error(y[held], score(nets, x[held]), target)
                n = len(x) - int(held.sum())
                rng = np.random.default_rng([epoch, row["block"]])
                states = n * _adam_epoch(member.network, states, x[~held], y[~held], member.error_fn, learning_rate,
                                         batch_size, rng)
                for i, state, error in zip(group, states, errors):
                    parts[i] = np.concatenate([state, [n, error, held.sum()]])
            total = np.concatenate(parts) if total is None else total + np.concatenate(parts)
        if total is not None:
            yield total
    return run


def fit_networks(blocks: Blocks, members: list[Member], target: str = "onehot", learning_rate: float = 0.005,
                 batch_size: int = 32, patience: int = PATIENCE_EPOCHS) -> list[FitResult]:
    """Train all members by Adam steps, with one pass over the rows an epoch.

    A member stops when its validation error has not improved for ``patience`` epochs, or after its
    last epoch; its best weights are kept. ``target`` is ``onehot`` or ``code`` (one output that
    regresses the class code).
    """
    sc = blocks.rdd.context
    states = [np.concatenate([m.network.flat(), np.zeros(2 * m.network.flat().size + 1)]) for m in members]
    best = [(math.inf, 0, s) for s in states]
    history: list[list[float]] = [[] for _ in members]
    active, epoch = list(range(len(members))), 0
    while active:
        shared = sc.broadcast([states[i] for i in active])
        sums = add_up(blocks.rdd.mapPartitions(_epoch([members[i] for i in active], shared, target, learning_rate,
                                                      batch_size, epoch)), sum(len(states[i]) for i in active))
        shared.destroy()
        going, at = [], 0
        for i in active:
            size = len(states[i])
            state, (n, error, n_held) = sums[at:at + size], sums[at + size:at + size + 3]
            at += size + 3
            if not n:
                raise ValueError("no training rows outside the validation share")
            if n_held:  # the error of the weights that entered this epoch
                history[i].append(error / n_held)
                if history[i][-1] < best[i][0]:
                    best[i] = (history[i][-1], epoch, states[i])
            if epoch == members[i].max_epochs or (n_held and epoch - best[i][1] >= patience):
                continue
            states[i] = state / n
            if not n_held:
                best[i] = (math.inf, epoch + 1, states[i])
            if n_held or epoch + 1 < members[i].max_epochs:
                going.append(i)
        active, epoch = going, epoch + 1
    return [FitResult(m.network.with_flat(s[:len(s) // 3]), e, h) for m, (_, e, s), h in zip(members, best, history)]


def _squares(difference: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Half the squares and their slopes; differences well beyond ``width`` weigh less and less."""
    if math.isinf(width):
        return 0.5 * difference ** 2, difference
    relative = (difference / width) ** 2
    return 0.5 * width ** 2 * np.log1p(relative), difference / (1 + relative)


def fit_exact(blocks: Blocks, member: Member, target: str = "onehot", widths: tuple[float, ...] = (math.inf,),
              patience: int = 20, l2: float = 1e-5) -> Network:
    """Train by quasi-Newton steps on the whole table's loss; an epoch is one step.

    The loss is cross-entropy for softmax outputs and else half the squared error, with an ``l2`` penalty
    a row. Squared errors pull an output between the values that a row may have. With several ``widths``
    the training goes on from each to the next, and ever more drawn to the likeliest value. It stops as
    ``fit_networks`` does. Only ``diff`` is the gradient of a loss, so only it is allowed.
    """
    if member.error_fn != "diff":
        raise ValueError("second-order steps need the error function 'diff'")
    softmax = member.network.layers[-1].activation == "softmax"
    theta = member.network.flat()
    for width in widths:
        def terms(block, theta: np.ndarray, width: float = width) -> tuple[float, np.ndarray, float]:
            net = member.network.with_flat(theta)
            draw, x, y = _unpack(block, net, target)

            def loss(y: np.ndarray, p: np.ndarray) -> float:
                return -np.log(np.maximum((p * y).sum(axis=1), EPS)).sum() if softmax else _squares(y - p, width)[0].sum()

            held = draw < member.validation_share
            error = loss(y[held], score(net, x[held]))
            x, y = x[~held], y[~held]
            if not len(x):
                return 0.0, np.zeros_like(theta), error
            outs = forward(net, x)
            slope = "diff" if softmax else lambda y, p: _squares(y - p, width)[1]
            gradient = len(x) * _flat_grads(net, gradients(net, outs, y, slope))
            return loss(y, outs[-1]) + 0.5 * l2 * len(x) * theta @ theta, gradient + l2 * len(x) * theta, error

        theta = minimise(summed(blocks.rdd, terms), theta, member.max_epochs,
                         patience=patience if member.validation_share else None)
    return member.network.with_flat(theta)


def _exchange(shape, shared, cfg: DropoutConfig, samples: int, seed: int, number: int):
    """Per partition: the blocks' states after their local steps, each times its rows."""
    def run(rows: Iterator) -> Iterator[np.ndarray]:
        net, total = shape.value, None
        for row in rows:
            _, x, y = _unpack(row, net, "onehot")
            rng = np.random.default_rng([seed, number, row["block"]])
            state = local_steps(net, shared.value, x.astype(np.float32), y.astype(np.float32), cfg, samples, rng)
            total = state * np.float32(len(x)) if total is None else total + state * np.float32(len(x))
        if total is not None:
            yield total
    return run


def fit_dropout(blocks: Blocks, init: Network, cfg: DropoutConfig, epochs: int, seed: int) -> Network:
    """Train a dropout network: every block runs its own steps, and all meet after each exchange."""
    weights = init.flat().astype(np.float32)
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    # sent once: as a part of every exchange's function, the driver would keep a copy for each
    shape = blocks.rdd.context.broadcast(Network([
        Layer(lay.weights.astype(np.float32), lay.bias, lay.activation, lay.slope) for lay in init.layers]))
    left, number = math.ceil(epochs * blocks.n_rows / blocks.n_blocks), 0  # samples of a block
    while left > 0:
        samples = min(left, cfg.samples_per_exchange)
        shared = blocks.rdd.context.broadcast(state)
        state = blocks.rdd.mapPartitions(
            _exchange(shape, shared, cfg, samples, seed, number)).treeReduce(np.add) / np.float32(blocks.n_rows)
        shared.destroy()
        left, number = left - samples, number + 1
    shape.destroy()
    return init.with_flat(state[0].astype(np.float64))
