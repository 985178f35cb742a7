"""Source mixes: targets against step-by-step sharing, quotas of the splitting tree, and the written documents."""

import collections
import re

import numpy as np
import pytest

from setlist.llm.mixing import mix_documents, share_out, split_quotas, write_mix

SCHEMA = "doc_id long, text string, source string, size long, takes string"  # names that clash


def shared_out(sizes, weights, most=3):
    """Share by weight, stop sources at their limit, and share the excess again until none is above."""
    targets = {s: 0.0 for s in sizes}
    rest, going = float(sum(sizes.values())), {s for s in sizes if weights[s] > 0 and sizes[s] > 0}
    while rest > 1e-6 and going:
        total = sum(weights[s] for s in going)
        for s in going:
            targets[s] += rest * weights[s] / total
        rest = sum(max(0.0, targets[s] - most * sizes[s]) for s in going)
        targets = {s: min(t, float(most * sizes[s])) for s, t in targets.items()}
        going = {s for s in going if targets[s] < most * sizes[s]}
    return targets


def test_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 3, None: 500, "d": 0, "e": 90, "f": 100}
    weights = {"a": 5.0, "b": 1.0, "c": 9.0, None: 2.0, "d": 3.0, "e": 4.0, "f": 0.0}
    got = share_out(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), spark.createDataFrame(list(weights.items()), "source string, weight double"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(shared_out(sizes, weights))


def test_splitting_tree_meets_quotas():
    quotas = np.array([1000, 0, 7, 300])
    shares = list(split_quotas(quotas, 13, 0, 12, seed=1))
    assert [shard for shard, *_ in shares] == list(range(13))
    end = np.zeros(4, int)
    for _, starts, counts in shares:
        assert (starts == end).all()  # disjoint and without gaps
        end += counts
        assert counts.sum() in (100, 101)
    assert (end == quotas).all()
    alone = [next(split_quotas(quotas, 13, shard, shard, seed=1)) for shard in range(13)]
    assert all((a[2] == b[2]).all() for a, b in zip(shares, alone))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(rng.integers(0, 40))), ["big", "big", "big", "small", None][i % 5]) for i in range(500)]
    rows += [(900, None, "big"), (901, "", "nothing"), (902, " \t\n long" * 3000, "small"), (None, "no id", "big"), rows[3], rows[3]]
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)


def test_mix(spark, docs, scratch):
    weights = spark.createDataFrame([("big", 1), ("small", 2), (None, 3), ("nothing", 1)], "source string, weight int")
    mixed = mix_documents(docs, weights, block_words=200, shard_words=1500)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    taken, targets, shards = collections.Counter(), {}, collections.defaultdict(collections.Counter)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or ""))
        assert sum(t.words for t in r.takes) <= 3 * r.size
        targets[r.doc.source] = r.target
        for t in r.takes:
            taken[r.doc.source] += t.words
            shards[t.shard][r.doc.source] += 1
    assert {s: taken[s] for s in targets} == pytest.approx(targets, abs=3)
    assert len(shards) > 5
    assert sum(len(sources) == 3 for sources in shards.values()) > len(shards) / 2  # shards hold the mix, not one source
    assert sorted(mix_documents(docs.repartition(7), weights, block_words=200, shard_words=1500).collect(), key=repr) == sorted(rows, key=repr)

    written = write_mix(mixed, f"{scratch}/mix").collect()
    assert len(written) == sum(len(r.takes) for r in rows)
    words = collections.Counter()
    for r in written:
        words[r.doc.source] += len(r.doc.text.split())
    assert words == +taken


def test_no_documents(spark):
    weights = spark.createDataFrame([], "source string, weight int")
    assert mix_documents(spark.createDataFrame([], SCHEMA), weights).collect() == []
