"""Document operators against brute force, over made-up texts with odd rows among them."""

import collections
import random
import re

import numpy as np
import pytest

from setlist.llm import near_copies, quality, repeats, secrets
from setlist.llm.language import predict, sample_labelled, train

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, spans string"  # names that clash


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["é", "Ünï", "　x"]
    passage = [rng.choice(words) for _ in range(70)]
    out = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([0, 3, 49, 50, 120, 300]))]
        if i % 3 == 0:
            text = text[:40] + passage[i % 15:] + text[40:]
        out.append(rng.choice([" ", "\n", "\t "]).join(text))
    for i in range(30):  # copies of an earlier text with some words changed, or none
        text = out[rng.randrange(60)].split(" ")
        for _ in range(i % 4):
            text[rng.randrange(len(text))] = "changed"
        out.append(" ".join(text))
    return [*out, None, "", "   ", "one two", "ONE two", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [((i * 37) % 1009, text, None, None, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    sets = {}
    for doc_id, text in rows.items():
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {doc_id: doc_id for doc_id in rows}
    while True:
        before = dict(group)
        for a in rows:
            for b in rows:
                if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in rows}


def test_estimated_similarity_is_close():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 64, 3000, np.uint64)
    for shared in (0, 1000, 2000):  # of two sets of 2,000
        one, other = pool[:2000], np.concatenate([pool[:shared], rng.integers(0, 1 << 64, 2000 - shared, np.uint64)])
        packed = [np.frombuffer(near_copies.pack(near_copies.minima(s)), np.uint64) for s in (one, other)]
        assert near_copies.estimate(packed[0], packed[1][None])[0] == pytest.approx(shared / (4000 - shared), abs=0.2)


def test_shared_boilerplate_makes_no_candidates(spark):
    rng = random.Random(8)
    boilerplate = " ".join(f"b{i}" for i in range(140))
    texts = [(i, f"{boilerplate} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(160))) for i in range(300)]
    texts.append((300, texts[7][1] + " more"))
    docs = spark.createDataFrame(texts, "id long, text string")
    sketches = docs.select("id", near_copies.pandas_udf(near_copies.sketch, near_copies.SKETCH)(docs.text.cast("binary")).alias("s")).select("id", "s.*")
    assert {tuple(r) for r in near_copies.candidate_clusters(sketches, 0.6).collect()} == {(7, 7), (300, 7)}


def test_repeats(docs):
    rows = {r.doc_id: split(r.text) for r in docs.collect()}
    first = {}
    for doc_id in sorted(rows):
        for i in range(len(rows[doc_id]) - 49):
            first.setdefault(tuple(rows[doc_id][i:i + 50]), doc_id)
    for r in repeats.remove_repeats(docs).select("doc.doc_id", "doc.text", "doc.n_words", "n_removed").collect():
        words, gone = rows[r.doc_id], set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < r.doc_id:
                gone.update(range(i, i + 50))
        assert split(r.text) == [w for i, w in enumerate(words) if i not in gone]
        assert r.n_removed == len(gone) and r.doc_id in rows


def test_factors_are_passages_of_earlier_documents(docs):
    rows = {r.doc_id: split(r.text) for r in docs.collect()}
    factors = repeats.find_factors(docs).collect()
    for r in factors:
        assert r.source_id < r.doc_id and r.end - r.start >= 50
        assert rows[r.doc_id][r.start:r.end] == rows[r.source_id][r.source_start:r.source_start + r.end - r.start]
    copies = [i for i in rows if len(rows[i]) > 49 and any(rows[i] == rows[j] for j in rows if j < i)]
    assert copies and all({r.start for r in factors if r.doc_id == i} >= {0} for i in copies)  # copies are parsed from their first word on
    assert max(r.end - r.start for r in factors) > 250


def test_text_counts(docs):
    for r in quality.text_counts(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = split(r.text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in (r.text or "").split("\n") if split(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))


def test_learned_rules_hold_on_other_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    good = lambda: " ".join(word() for _ in range(80))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! ")) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    counts = quality.text_counts(table)
    rules = quality.fit_rules(counts, labels)
    assert rules and all(r.ok == (r.doc_id % 4 > 0) for r in counts.select("doc_id", quality.rule_verdict(rules).alias("ok")).collect())
    assert quality.fit_rules(counts, labels.limit(0)) == []


def test_secrets_are_told_from_examples(spark):
    # Made-up credentials.
    example, own = "Zx81Kq0PvB7nLm3TfR5w", "Qp94Lk2JhG6fDs1AzX8c"
    rows = [(i, f"é use {example} here", f"s{i}") for i in range(5)] + [
        (10, f"key {own}\nPassWord = \"abc12\" api-key token: 'abcdef'", "s1"), (11, None, None), (12, "", "s1"),
        (13, "AKIA" + "A" * 16 + " " + "0f" * 12, "s2"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    at = rows[5][1].index("token")
    assert got[10] == [("random", 4, 24, True), ("assign", at, at + 14, True)]
    assert got[13] == [("access", 0, 20, True), ("hex", 21, 45, True)]
    assert all(got[i] == [] for i in (0, 1, 2, 3, 4, 11, 12))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).select("doc.*").collect()}
    assert own not in masked[10] and masked[13] == "[secret] [secret]" and masked[11] is None and masked[0] == rows[0][1]


def test_secrets_are_masked_whatever_the_id(spark):
    # Made-up credentials; rows without an id, rows that share one, and repeated rows.
    rows = [(None, "password = hunter22", "a"), (1, "secret: abcdef1 x", "a"), (1, "long text before secret: ghijkl2", "b"), (2, "none", "a")]
    docs = spark.createDataFrame(rows + rows[1:2], "doc_id long, text string, source string")
    masked = sorted((r.doc_id or 0, r.text) for r in secrets.mask_secrets(docs).select("doc.*").collect())
    assert masked == [(0, "[secret]"), (1, "[secret] x"), (1, "[secret] x"), (1, "long text before [secret]"), (2, "none")]


def test_languages_are_learned(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "no", "ri", "to"], "bb": ["sch", "ung", "ein", "ber"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    net = train(*sample_labelled(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    odd = [(0, None), (1, "12 !"), (2, ""), (3, text("aa", 9000)), (4, text("bb", 3).upper())]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    got = {r.doc_id: r.found for r in table.select("doc_id", predict(net, table.text).alias("found")).collect()}
    assert [got[i].lang for i in range(5)] == ["und", "und", "und", "aa", "bb"] and 0.5 < got[4].score <= 1
    assert table.select(predict(train([], []), table.text).alias("f")).distinct().collect()[0].f == ("und", 0.0)


@pytest.mark.parametrize("operator", [
    near_copies.near_copy_groups, repeats.remove_repeats, secrets.find_secrets, secrets.mask_secrets, quality.text_counts,
])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
