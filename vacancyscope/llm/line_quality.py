"""Text quality from its lines: a linear-chain conditional random field.

Every line is good or bad. How likely each is depends on the line's own shape,
on the lines beside it, and on the labels of its neighbours. The field learns
from labelled documents whose lines all carry the document's label. A
document's quality is the chance of each line being good, by the
forward-backward algorithm, averaged over the lines by their length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYMBOLS = re.compile(r"[^\w\s]|_")
_DIGITS = re.compile(r"\d")
#: Numbers that describe one line; each line also gets those of its neighbours.
N_SHAPE = 11


@dataclass(frozen=True)
class Field:
    """Weights of a line's features for "good", and of label pairs (previous, next)."""

    weights: np.ndarray
    pairs: np.ndarray


def _shape(line: str, repeats: int) -> tuple[float, ...]:
    words = line.split()
    n, size = max(1, len(words)), max(1, len(line))
    symbols = len(_SYMBOLS.findall(line)) / size
    capitals = sum(map(str.isupper, words)) / n
    same_next = sum(map(eq, words, words[1:])) / n
    return (symbols, min(1.0, 10 * symbols), capitals, float(capitals > 0.5), same_next, float(same_next > 0.2),
            1 - len(set(words)) / n, len(_DIGITS.findall(line)) / size, min(size / n, 40) / 10, np.log1p(len(words)) / 5,
            float(repeats > 1))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every line, and the lines' lengths (1 at least)."""
    lines = text.split("\n")
    times = Counter(lines)
    own = np.array([_shape(line, times[line]) for line in lines], np.float32)
    edge = np.zeros((1, N_SHAPE), np.float32)
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    return (np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1),
            np.array([max(1, len(line)) for line in lines], np.float32))


def _batches(lengths: list[int], size: int) -> Iterator[np.ndarray]:
    """Documents of similar line counts together, ``size`` at a time."""
    order = np.argsort(lengths, kind="stable")
    return (order[at:at + size] for at in range(0, len(order), size))


def _forward_backward(scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of "good" for every line (documents x lines), and each document's expected label pairs.

    ``scores`` are the log odds of "good" without the neighbours' labels.
    Messages are scaled to sum to 1, so long documents neither overflow nor
    vanish.
    """
    docs, steps = scores.shape
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emit = np.stack([1 - good, good], axis=2)
    move = np.exp(pairs)
    ahead, back = np.empty((docs, steps, 2)), np.ones((docs, steps, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, steps):
        message = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = message / message.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        message = (back[:, t + 1] * emit[:, t + 1]) @ move.T
        inside = (t + 1 < lengths)[:, None]
        back[:, t] = np.where(inside, message / message.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    marginal = both[:, :, 1] / both.sum(axis=2)
    joint = ahead[:, :-1, :, None] * move * (emit[:, 1:] * back[:, 1:])[:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    joint *= (np.arange(1, steps) < lengths[:, None])[:, :, None, None]
    return marginal, joint.sum(axis=1)


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(parts), max(map(len, parts)), *parts[0].shape[1:]))
    for row, part in zip(out, parts):
        row[:len(part)] = part
    return out


def fit_field(features: list[np.ndarray], labels: list[int], rounds: int = 250, penalty: float = 1e-3) -> Field:
    """The field that makes the documents' labels likeliest, by Adam steps on the penalised log likelihood.

    Every document weighs the same, however many lines it has.
    """
    weights, pairs = np.zeros(3 * N_SHAPE + 1), np.zeros((2, 2))
    moment, spread = np.zeros(weights.size + 4), np.zeros(weights.size + 4)
    lengths, labels = np.array([len(f) for f in features]), np.array(labels)
    batches = [(_padded([features[i] for i in chosen]), lengths[chosen], labels[chosen])
               for chosen in _batches(lengths, 256)]
    for step in range(1, rounds + 1):
        slope, pair_slope = -penalty * weights, -penalty * pairs
        for x, sizes, good in batches:
            marginal, met = _forward_backward(x @ weights, sizes, pairs)
            share = (np.arange(x.shape[1]) < sizes[:, None]) / sizes[:, None]
            slope += np.einsum("dl,dlf->f", (good[:, None] - marginal) * share, x) / len(labels)
            held = np.zeros((len(good), 2, 2))
            held[np.arange(len(good)), good, good] = sizes - 1
            pair_slope += ((held - met) / sizes[:, None, None]).sum(axis=0) / len(labels)
        gradient = np.concatenate([slope, pair_slope.ravel()])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        change = 0.1 * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, pairs = weights + change[:-4], pairs + change[-4:].reshape(2, 2)
    return Field(weights, pairs)


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Field | None:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    The sample bounds what reaches the driver: features, not texts. Rows with a
    null id or label teach nothing. None if no labelled document is left.
    """
    chosen = (labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    taught = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("body", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(text)[0].tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    rows = taught.mapInArrow(describe, "features binary, label int").collect()
    if not rows:
        return None
    features = [np.frombuffer(row.features, np.float32).reshape(-1, 3 * N_SHAPE + 1) for row in rows]
    return fit_field(features, [int(row.label > 0) for row in rows])


def score_texts(texts: list[str | None], field: Field | None) -> list[tuple[float, int, int]]:
    """The score of each text, its number of lines and of good lines."""
    lines = [line_features(text or "") for text in texts]
    out = [(0.5, len(sizes), 0) for _, sizes in lines]
    for chosen in _batches([len(sizes) for _, sizes in lines], 64) if field else ():
        odds = _padded([lines[i][0] @ field.weights for i in chosen])
        sizes = np.array([len(lines[i][1]) for i in chosen])
        for i, row in zip(chosen, _forward_backward(odds, sizes, field.pairs)[0]):
            good, weight = row[:len(lines[i][1])], lines[i][1]
            out[i] = (float(np.clip(good @ weight / weight.sum(), 0, 1)), len(good), int((good >= 0.5).sum()))
    return out


def score_documents(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better), ``n_lines`` and ``n_good_lines`` for every row.

    Only the text is looked at. Null counts as the empty text, which is one
    empty line. Without a field every score is 0.5. Repeated rows are scored
    alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = score_texts(part.column(1).to_pylist(), field)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*found))], names)

    names = [id_col, "score", "n_lines", "n_good_lines"]
    return docs.select(id_col, text_col).mapInArrow(
        scored, f"`{id_col}` {kind}, score double, n_lines long, n_good_lines long")


def keep_good(docs: DataFrame, field: Field | None, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows, unchanged, whose text scores ``least`` or more; all of them without a field."""
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = score_texts(part.column(place).to_pylist(), field)
                yield part.filter(pa.array([score >= least for score, _, _ in scores]))

    return docs.mapInArrow(kept, docs.schema)
