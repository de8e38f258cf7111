"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class ByteNet:
    """Byte embeddings, one filter bank per width, and a softmax layer over pooled features."""

    labels: list[str]
    embed: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], rng: np.random.Generator, dims: int = 8, filters: int = 16) -> ByteNet:
        f32 = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(labels, f32(256, dims, scale=0.5), [f32(w * dims, filters, scale=(w * dims) ** -0.5) for w in WIDTHS],
                   f32(len(WIDTHS) * filters, len(labels), scale=0.1), np.zeros(len(labels), np.float32))

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest response in each window, and where it lies."""
        x = self.embed[windows]
        best, where = [], []
        for w, bank in zip(WIDTHS, self.filters, strict=True):
            at = windows.shape[1] - w + 1
            grams = np.lib.stride_tricks.as_strided(x, (len(x), at, bank.shape[0]), x.strides)
            response = grams.reshape(-1, bank.shape[0]) @ bank
            response = response.reshape(len(x), at, -1)
            where.append(response.argmax(1))
            best.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
        return np.concatenate(best, 1), where

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = np.maximum(features, 0) @ self.out + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        x = self.embed[windows]
        best = []
        for w, bank in zip(WIDTHS, self.filters, strict=True):
            grams = np.lib.stride_tricks.as_strided(x, (len(x), x.shape[1] - w + 1, bank.shape[0]), x.strides)
            best.append(_greatest((grams.reshape(-1, bank.shape[0]) @ bank).reshape(len(x), -1, bank.shape[1])))
        return self.probabilities(np.concatenate(best, 1))


def _greatest(response: np.ndarray) -> np.ndarray:
    """The maximum over the middle axis, by halves: much faster than ``max(1)`` on a short last axis."""
    while response.shape[1] > 1:
        half = (response.shape[1] + 1) // 2
        response = np.maximum(response[:, :half], response[:, -half:])
    return response[:, 0]


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in windows of fixed length; the last one is filled with spaces."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    padded = np.full(max(1, -(-len(data) // WINDOW)) * WINDOW, 32, np.uint8)
    padded[: len(data)] = data
    return padded.reshape(-1, WINDOW)


def train(samples: list[tuple[bytes, str]], steps: int = 600, batch: int = 64, seed: int = 7) -> ByteNet | None:
    """Fit the network to labelled text by Adam on windows of random place and length.
    Languages are drawn equally often. Without samples there is no network."""
    labels = sorted({label for _, label in samples})
    if not labels:
        return None
    rng = np.random.default_rng(seed)
    net = ByteNet.fresh(labels, rng)
    by_label = [[text for text, label in samples if label == name and text] or [b" "] for name in labels]
    params = [net.embed, *net.filters, net.out, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    dims = net.embed.shape[1]
    for step in range(1, steps + 1):
        truth = rng.integers(len(labels), size=batch)
        x = np.full((batch, WINDOW), 32, np.uint8)
        for row, k in zip(x, truth, strict=True):
            text = by_label[k][rng.integers(len(by_label[k]))]
            start = rng.integers(max(1, len(text) - WINDOW + 1))
            part = np.frombuffer(text, np.uint8)[start : start + int(rng.integers(WINDOW // 8, WINDOW + 1))]
            row[: len(part)] = _FOLD[part]
        found, where = net.features(x)
        error = net.probabilities(found)
        error[np.arange(batch), truth] -= 1
        error /= batch
        active = np.maximum(found, 0)
        back = (error @ net.out.T) * (found > 0)
        grads = [np.zeros_like(net.embed)]
        for k, (w, bank) in enumerate(zip(WIDTHS, net.filters, strict=True)):
            g = back[:, k * bank.shape[1] : (k + 1) * bank.shape[1]]
            at = where[k][:, :, None] + np.arange(w)  # the bytes under each filter's best place
            under = x[np.arange(batch)[:, None, None], at]
            grams = net.embed[under].reshape(batch, bank.shape[1], -1)
            grads.append(np.einsum("bf,bfi->if", g, grams))
            np.add.at(grads[0], under, (g[:, :, None] * bank.T).reshape(batch, -1, w, dims))
        grads += [active.T @ error, error.sum(0)]
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                    documents: int = 4000, chars: int = 2000) -> list[tuple[bytes, str]]:
    """A bounded sample of labelled text: about ``documents`` rows in all, spread evenly over the
    labels and drawn by a hash of the id, with at most ``chars`` characters of each."""
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in docs.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, documents / len(counts) / n)])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where(draw < share[F.col(label_col)]).select(F.substring(text_col, 1, chars), label_col)
    return sorted((r[0].encode(), r[1]) for r in rows.collect())


def identify(text: Column, net: ByteNet | None) -> Column:
    """(``lang``, ``score``) of each whole text. All windows are judged and their probabilities
    averaged by length. Null texts and texts without a letter, and all texts without a trained
    network, give ``und`` with score 0."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [], []
            for t in texts:
                data = (t.as_py() or "").encode()
                windows, total = windows_of(data), 0
                for i in range(0, len(windows), 64):  # bounded memory for very long texts
                    part = net.predict(windows[i : i + 64])
                    filled = np.full(len(part), WINDOW)
                    if i + 64 >= len(windows):
                        filled[-1] = len(data) - (len(windows) - 1) * WINDOW
                    total = total + filled @ part
                mean = total / max(1, len(data))
                langs.append(net.labels[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
