"""Mined phrases against brute force, over made-up texts."""

import collections
import random
import re

import pytest

from setlist.llm.phrases import mine_phrases

SCHEMA = "text string, lang string, phrase string, n long"  # names that clash


def expected(rows, least, most):
    counts, words_of = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        longer = collections.Counter()
        for phrase, a in found.items():
            for size in range(1, len(phrase) if a >= least else 0):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], a)
        scored = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["a", "b", "c", "Dé", "dÉ", "É", "A", "-", "　x", "#1"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", " . ", ", ", "\n", "?! ", "  "]) for _ in range(n))
    out = [(text(rng.choice([0, 1, 5, 60])), rng.choice(["en", "en", "de", None])) for _ in range(120)]
    return out + [(None, "en"), ("", None), ("...", "fr"), (" only ", "fr"), ("go on and on " * 4000, "en"), out[5], out[5]]


@pytest.mark.parametrize("most", [3, 10_000])
def test_phrases_match_brute_force(spark, rows, most):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in mine_phrases(docs, least=5, most=most).collect()]
    assert sorted(got) == expected(rows, 5, most)
    assert len(got) > 5


def test_long_stripes_are_merged_from_parts(spark, rows, monkeypatch):
    from setlist.llm import phrases

    whole = [b.to_pylist() for b in phrases.stripes("en", [b"a b a c a d b a"], range(1, 3))]
    monkeypatch.setattr(phrases, "ENTRIES_PER_ROWS", 2)
    parts = [b.to_pylist() for b in phrases.stripes("en", [b"a b a c a d b a"], range(1, 3))]
    entries = lambda batches: sorted((r["prefix"], *e) for b in batches for r in b for e in zip(r["next"], r["n"]))
    assert entries(parts) == entries(whole)
    assert len(parts) > len(whole)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
