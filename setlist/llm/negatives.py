"""Hard negatives by an inverted multi-index: vectors of another label that are nearly as close as a positive.

Vectors are cut in half, and each half gets the code of its nearest word in a
codebook of its own.  A pair of codes is a cell.  For an anchor, no vector of a
cell can score more than its two halves allow, given the distance from the code
words to their farthest vectors.  A heap visits the cells in order of this
bound and stops as soon as the rest can't change the result, so the result is
that of a full search.

All vectors are searched in blocks of bounded size, and anchors meet them in
blocks too; only the few best rows of each block are merged.  Codebooks are
learned from a sample, which affects the speed of the search and never its
result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.batches import prepare

CODES = 8
SAMPLE_ROWS = 4000
BLOCK_ROWS = 8192
_EXACT = 2.0 ** 53
_FOUND = "anchor long, place int, id long, score long"


def learn_codebook(rows: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """K-means centres of the rows; a single zero if there are none."""
    distinct = np.unique(rows, axis=0)
    if not len(distinct):
        return np.zeros((1, rows.shape[1]))
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]].astype(float)
    for _ in range(rounds):
        nearest = encode(rows, centres)
        for code in np.unique(nearest):
            centres[code] = rows[nearest == code].mean(axis=0)
    return centres


def encode(rows: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """The nearest code word of each row."""
    return ((codebook ** 2).sum(axis=1) - 2 * (rows @ codebook.T)).argmin(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of integers, short ones filled up with zeros; in double precision where all products stay exact."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]] = column.flatten().to_numpy()
    longest = np.abs(out.astype(float)).max(initial=0.0)
    return out.astype(float) if longest ** 2 * width < _EXACT else out


class MultiIndex:
    """Vectors of one block by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self._cut = codebooks[0].shape[1]
        self._codebooks = codebooks
        halves = vectors[:, :self._cut], vectors[:, self._cut:]
        codes = [encode(half, book) for half, book in zip(halves, codebooks)]
        self._radii = []
        for half, book, code in zip(halves, codebooks, codes):
            radii = np.full(len(book), -np.inf)
            np.maximum.at(radii, code, np.linalg.norm(half - book[code], axis=1))
            self._radii.append(radii)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self._starts = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The highest possible score, first row and end of each cell, from high to low scores."""
        sums = []
        for half, book, radii in zip((anchor[:self._cut], anchor[self._cut:]), self._codebooks, self._radii):
            used = np.flatnonzero(radii >= 0)
            highest = book[used] @ half + np.linalg.norm(half) * radii[used]
            order = np.argsort(-highest)
            sums.append((highest[order].tolist(), used[order].tolist()))
        (one, first), (other, second) = sums
        heap = [(-one[0] - other[0], 0, 0)] if one else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(self._codebooks[1]) + second[j]
            yield 0.5 - bound, self._starts[cell], self._starts[cell + 1]  # scores are integers; half of one covers rounding
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - other[0], i + 1, 0))
            if j + 1 < len(other):
                heapq.heappush(heap, (-one[i] - other[j + 1], i, j + 1))

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], most: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``most`` allowed rows in it as ``(-score, id)``."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed, goal, cells = min(low for low, _ in windows), BLOCK_ROWS // 32, self.cells(anchor)
        while True:
            parts, rows, bound = [], 0, -np.inf
            for highest, start, end in cells:
                bound = max(bound, highest)
                parts.append(np.arange(start, end))
                rows += end - start
                if rows >= goal or highest < needed:
                    break
            if bound < needed or not rows:
                return found
            at = np.concatenate(parts)
            scores = self.vectors[at] @ anchor
            open_rows = (scores >= needed) & allowed[at]
            at, scores = at[open_rows], scores[open_rows]
            for window, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    ids, negated = self.ids[at[inside]], -scores[inside]
                    first = np.lexsort((ids, negated))[:most]
                    found[window] = sorted(found[window] + list(zip(negated[first].tolist(), ids[first].tolist())))[:most]
            needed = min(low if len(best) < most else -best[-1][0] for best, (low, _) in zip(found, windows))
            goal *= 2


def _search(codebooks: list[np.ndarray], width: int, same_label: bool, most: int, percents: tuple[int, int]):
    def search(table: pa.Table) -> pa.Table:
        is_anchor = table["is_anchor"].to_numpy()
        ids, labels = table["id"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        rows = np.flatnonzero(~is_anchor)
        vectors = _matrix(table["vector"], width)
        index = MultiIndex(ids[rows], labels[rows], vectors[rows], codebooks)
        out = []
        for at, scores in zip(np.flatnonzero(is_anchor), table["scores"].filter(table["is_anchor"]).to_pylist()):
            allowed = ((index.labels == labels[at]) == same_label) & (index.ids != ids[at])
            windows = [(-(-percents[0] * s // 100), percents[1] * s // 100) for s in scores] if scores else [(-np.inf, np.inf)]
            for place, best in enumerate(index.best(vectors[at], allowed, windows, most)):
                out += [(ids[at], place, found, -negated) for negated, found in best]
        columns = zip(*out) if out else ((),) * 4
        return pa.table([pa.array(np.array(c, np.int64)) for c in columns], ["anchor", "place", "id", "score"]).cast(
            pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        )

    return search


def _best_rows(rows: DataFrame, anchors: DataFrame, part: str, search, most: int) -> DataFrame:
    """Let every block of anchors meet every block of rows in the same ``part``, and merge what is found."""
    blocks = lambda frame, name: frame.groupBy(part).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    counts = blocks(rows, "blocks").join(blocks(anchors, "groups"), part)
    mine = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["id", "label", "vector", "scores", "is_anchor"]
    spread = lambda frame, block, group: frame.join(counts, part).select("*", block.alias("block")).select(part, *[c for c in columns if c != part], "block", group.alias("group"))
    met = spread(rows.withColumn("scores", F.lit(None).cast("array<long>")).withColumn("is_anchor", F.lit(False)), mine("blocks"), every("groups")).unionByName(
        spread(anchors.withColumn("is_anchor", F.lit(True)), every("blocks"), mine("groups"))
    )
    found = met.groupBy(part, "block", "group").applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percents: tuple[int, int] = (80, 100), scale: int = 256,
) -> DataFrame:
    """Find the nearest rows of another label whose score is within ``percents`` of a positive's.

    ``vectors`` has an integer ``vec_id``, an ``embedding`` array and a
    ``label``; ``anchors`` has the ``vec_id`` of the rows to search for.
    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product of two such vectors; equal scores are in order of id.  The
    positives of an anchor are its nearest rows of the same label.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without
    negatives have no rows.  Rows with a null id, label or vector and vectors
    with a null or non-finite component take no part.  Short vectors count as
    filled up with zeros.  Of rows that share an id, the one with the least
    label and vector counts.
    """
    prepare(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*", F.lit(0).alias("everything")).checkpoint()
    )
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    share = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / max(count, 1)) * (1 << 30))
    sample = _matrix(rows.filter(share).orderBy("id").select("vector").toArrow()["vector"], width)
    codebooks = [learn_codebook(half) for half in (sample[:, :width // 2], sample[:, width // 2:])]

    chosen = rows.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id", "left_semi").withColumn("scores", F.lit(None).cast("array<long>"))
    near = _best_rows(rows, chosen, "label", _search(codebooks, width, True, positives, percents), positives).select(
        "anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("positive", "positive_score"))).alias("found"))
    asked = chosen.drop("scores").join(scores.select(F.col("anchor").alias("id"), F.col("found.positive_score").alias("scores")), "id")
    found = _best_rows(rows, asked, "everything", _search(codebooks, width, False, negatives, percents), negatives)
    return found.withColumn("positive", F.col("place") + 1).withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor", "positive"]
    ).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
