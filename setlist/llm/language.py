"""Language identification with a small convolutional network over bytes.

The network slides filters of two, three and four bytes over a window of
text, keeps each filter's largest response and feeds those to a softmax over
the languages.  As its input is bytes, a filter is a table with one row per
byte value and position, and a response is a sum of looked-up rows; no
embedding or matrix product is needed.  Training is plain numpy on the
driver, on a bounded sample; prediction runs over all windows of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WINDOW_BYTES = 256
FILTERS = 8
UNKNOWN = "und"
SAMPLE_SHARES = 10  # a language's sample is picked in so many parts, as most texts may be in one language
_SPACE = 32


@dataclass
class ByteNet:
    """``singles[w]`` holds (width, byte, filter) tables; ``weights`` and ``bias`` map pooled responses to languages."""

    languages: list[str]
    singles: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def lookups(self) -> dict[int, list[tuple[int, np.ndarray]]]:
        """Per width, tables over pairs of neighbouring bytes (or one byte) with the offset they read at."""
        out = {}
        for width, table in self.singles.items():
            tables = [(at, (table[at][:, None] + table[at + 1]).reshape(65536, -1)) for at in range(0, width - 1, 2)]
            out[width] = tables + [(width - 1, table[-1])] * (width % 2)
        return out


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``WINDOW_BYTES`` bytes that cover all texts, and the number of rows of each text."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)
    padded = b"".join(text.ljust(n * WINDOW_BYTES) for text, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), counts


def window_scores(net: ByteNet, lookups: dict, windows: np.ndarray) -> np.ndarray:
    """Unnormalised log probability of each language for each window."""
    scores = np.empty((len(windows), len(net.languages)), np.float32)
    for at in range(0, len(windows), 128):
        block = windows[at:at + 128]
        pairs = (block[:, :-1].astype(np.int32) << 8) | block[:, 1:]
        pooled = []
        for width, tables in lookups.items():
            last = WINDOW_BYTES - width + 1
            total = None
            for offset, table in tables:
                codes = (pairs if len(table) > 256 else block)[:, offset:offset + last]
                rows = table.take(codes, axis=0, mode="clip")
                total = rows if total is None else np.add(total, rows, out=total)
            pooled.append(total.max(axis=1))
        scores[at:at + 128] = np.maximum(np.hstack(pooled), 0) @ net.weights + net.bias
    return scores


def train(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNet | None:
    """Fit the network by Adam on the first window of each text; None without labelled text."""
    if not texts:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    windows = np.stack([np.frombuffer(text[:WINDOW_BYTES].ljust(WINDOW_BYTES), np.uint8) for text in texts])
    net = ByteNet(
        languages,
        {width: rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in (2, 3, 4)},
        rng.normal(0, 0.1, (3 * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*net.singles.values(), net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    columns = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for batch in np.array_split(order, -(-len(order) // 64)):
            x, rows = windows[batch].astype(np.int64), np.arange(len(batch))
            pooled, at = [], []
            for width, table in net.singles.items():
                conv = sum(table[k][x[:, k:WINDOW_BYTES - width + 1 + k]] for k in range(width))
                at.append(conv.argmax(axis=1))
                pooled.append(conv.max(axis=1))
            pooled = np.hstack(pooled)
            active = np.maximum(pooled, 0)
            scores = active @ net.weights + net.bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[rows, target[batch]] -= 1
            error /= len(batch)
            back = (error @ net.weights.T) * (pooled > 0)
            gradients = []
            for i, (width, table) in enumerate(net.singles.items()):
                gradient = np.zeros_like(table)
                for k in range(width):
                    np.add.at(gradient[k], (x[rows[:, None], at[i] + k], columns), back[:, i * FILTERS:(i + 1) * FILTERS])
                gradients.append(gradient)
            gradients += [active.T @ error + 1e-4 * net.weights, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(params, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def sample_labelled(docs: DataFrame, per_language: int = 1500, most: int = 20_000) -> tuple[list[bytes], list[str]]:
    """One window from each of a bounded number of labelled texts, spread evenly over the languages.

    Texts are picked by a hash of their id, and windows start at a place that
    hash determines, so neither order nor length of the table matters.
    """
    mark = F.xxhash64("doc_id", F.lit(1))
    start = F.pmod(mark, F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)).cast("long")).cast("int") + 1
    picked = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", mark.alias("mark"), F.lower(F.substring("text", start, F.lit(WINDOW_BYTES))).alias("part"))
        .withColumn("share", F.pmod(F.xxhash64("mark"), F.lit(SAMPLE_SHARES)))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy("mark", "part")))
        .filter(F.col("place") <= -(-per_language // SAMPLE_SHARES))
        .orderBy("place", "lang", "share").limit(most).toPandas()
    )
    return [part.encode() for part in picked["part"]], list(picked["lang"])


def predict(net: ByteNet | None, text: Column) -> Column:
    """Struct of the most probable language and its probability, from all windows of a text.

    A null text, a text without a letter, or no network: ``und`` and 0.
    """
    def languages(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        known = np.flatnonzero(texts.notna())
        if net is None or not len(known):
            return out
        lookups = net.lookups()
        for at in range(0, len(known), 256):
            part = known[at:at + 256]
            windows, counts = cut_windows([texts.iloc[i] for i in part])
            ends = np.cumsum(counts)
            scores = np.add.reduceat(window_scores(net, lookups, windows), ends - counts, axis=0) / counts[:, None]
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            out.loc[part, "lang"] = np.array(net.languages, object)[chance.argmax(axis=1)]
            out.loc[part, "score"] = chance.max(axis=1).astype(float)
        return out

    readable = F.when(text.rlike(r"\p{L}"), F.lower(text).cast("binary"))
    return pandas_udf(languages, "lang string, score double")(readable)
