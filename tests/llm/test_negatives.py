"""Hard negatives against a full search, over made-up vectors with odd rows among them."""

import math

import numpy as np
import pytest

from setlist.llm import negatives
from setlist.llm.negatives import MultiIndex, learn_codebook, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, scores string"  # names that clash


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 7))
    out = [(i, (centres[i % 6] + rng.normal(size=7) * 0.2).astype(np.float32).tolist(), i % 4) for i in range(400)]
    out += [(1000 + i, out[3][1], i % 4) for i in range(60)]  # one vector many times over
    odd = [(2000, None, 1), (2001, [1.0, None] * 3, 1), (2002, [math.nan] * 7, 1), (2003, [math.inf] * 7, 1), (2004, out[0][1], None)]
    return out + odd + [(None, out[0][1], 1), (2010, [1.0, 2.0], 1), (2011, [], 2), out[8], out[8]]


def expected(rows, anchors, percents=(80, 100), most=5):
    usable = {i: (np.floor(256 * np.array(v + [0.0] * (7 - len(v)))), label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in anchors & usable.keys():
        vector, own = usable[anchor]
        ranked = sorted((-int(v @ vector), i, label) for i, (v, label) in usable.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:most]:
            inside = [r for r in ranked if r[2] != own and -percents[0] * score <= -100 * r[0] <= -percents[1] * score][:most]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [8192, 64])
def test_negatives_match_full_search(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0}
    got = mine_negatives(vectors, spark.createDataFrame([(i,) for i in anchors], "vec_id long"))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, anchors)


def test_search_stops_early_and_bounds_hold():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * (rng.normal(size=(8, 6))[rng.integers(0, 8, 3000)] * 3 + rng.normal(size=(3000, 6)) * 0.1))
    books = [learn_codebook(vectors[:, :3]), learn_codebook(vectors[:, 3:])]
    index = MultiIndex(np.arange(3000), np.zeros(3000), vectors, books)
    bounds = list(index.cells(vectors[0]))
    assert [b for b, *_ in bounds] == sorted((b for b, *_ in bounds), reverse=True)
    assert sum(end - start for _, start, end in bounds) == 3000
    assert all((index.vectors[start:end] @ vectors[0] <= bound).all() for bound, start, end in bounds)
    seen = []
    cells = index.cells
    index.cells = lambda anchor: (seen.append(cell) or cell for cell in cells(anchor))
    index.best(vectors[0], np.ones(3000, bool), [(-np.inf, np.inf)], 5)
    assert len(seen) < len(bounds)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(empty, empty).collect() == []
