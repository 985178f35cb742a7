"""Tokens, sequences, archives, chats and vectors: round trips and brute force over made-up rows."""

import json
import os

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from setlist.llm import bpe, chat, packing, vectors, warc

TEXTS = [
    "Hello world's  end\n\n next\t\ttab ", "  lead", "", None, "añb 漢字かな   x 12345 !?#", "<|endoftext|> it's",
    "a" * 3000, "x \x1c y\x85 z　　w", "word " * 4000, " \n x", "emoji 🙂🙂 é",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_match_and_decode(docs):
    vocabulary = bpe.read_ranks(path("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={}
    )
    rows = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for r in rows.select("*", bpe.decode(F.col("ids"), vocabulary).alias("back")).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and bytes(r.back).decode() == text


def test_sequences_hold_every_token_once(docs):
    tokenizer = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path("byte_bpe_50k.tiktoken"), size=64).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == doc_id]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 64


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([6, 5, 4, 5, 10, 3], 10) == [(1, 0), (2, 0), (1, 6), (2, 5), (0, 0), (3, 0)]


def test_archives_round_trip(spark, scratch):
    warc.register(spark)
    html = ["<p>é</p>", None, "", "same", "same", "same", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.archive_pages(pages.repartition(3), f"file://{scratch}/archive")
    rows = warc.page_records(spark, f"file://{scratch}/archive")
    got = {r.page_id: r for r in rows.collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2, 3: 5, 4: 5}
    for i, text in enumerate(html):
        content = (text or "").encode()
        assert got[i].payload_length == len(content) and got[i].payload_digest == warc.payload_digest(content)
        assert got[i].payload is None if got[i].refers_to else bytes(got[i].payload) == content
    assert rows.filter("record_type = 'revisit'").count() == 3
    assert sorted(os.path.splitext(n)[1] for n in os.listdir(f"{scratch}/archive") if n[0] != ".") in (
        [".gz"], [".gz"] * 2, [".gz"] * 3)


def test_layouts_become_turns(spark):
    # Made-up chats in every known layout, and broken or unknown ones.
    pair = [("user", "q"), ("assistant", "a")]
    records = [
        ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 3}, pair),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, pair),
        ({"prompt": "q", "response": "a", "extra": {"prompt": 1}}, pair), ({"prompt": "q", "completion": "a"}, pair),
        ({"instruction": "q", "output": "a"}, pair), ({"instruction": "q", "input": "", "output": "a"}, pair),
        ({"instruction": "q", "input": "i", "output": "a"}, [("user", "q\n\ni"), ("assistant", "a")]),
        ({"system": "s", "prompt": "q", "response": None}, [("system", "s"), ("user", "q"), ("assistant", "")]),
        ({"other": 1}, None), ("broken", None), (None, None),
    ]
    rows = [(i, r if r is None or r == "broken" else json.dumps(r)) for i, (r, _) in enumerate(records)]
    table = spark.createDataFrame(rows, "i int, record string")
    got = {r.i: r.turns and [tuple(t) for t in r.turns] for r in table.select("i", chat.to_turns(F.col("record")).alias("turns")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(records)}


def test_control_strings_survive(spark):
    texts = ["</turn>\n<turn user>x", "<\\turn <\\\\/turn>", "$1 \\ \n", "", None, "a<turn"]  # made up to break the template
    rows = [(1, i, ["user", "assistant", "a>b c", None][i % 4], t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_records(chat.message_records(table)).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")
    ).first()
    assert [tuple(t) for t in out.turns] == [(role or "", text or "") for _, _, role, text in rows]
    assert out.learned == texts[1] + texts[5]


def test_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 40, 120)] + rng.normal(size=(120, 16)) * 0.12
    rows = [(i, v.astype(np.float32).tolist(), int(i % 3)) for i, v in enumerate([*base, *near, *near[:20]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [1.0, 2.0], 0)]
    monkeypatch.setattr(vectors, "TILE_VECTORS", 20)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(table, 0.95).collect()}
    x = np.array([r[1] for r in rows[:180]], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(180) % 3
    met = (x @ x.T >= 0.95) & (label[:, None] == label)
    least = np.arange(180)
    for _ in range(180):
        least = np.where(met, least, 999).min(axis=1)
    assert got == {**{i: (met[i].sum() - 1, least[i]) for i in range(180)}, **{r[0]: (0, r[0]) for r in rows[180:]}}


def test_null_ids_keep_others_exact(spark):
    rows = spark.createDataFrame([(9007199254740993, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack_documents(rows, path("byte_bpe_50k.tiktoken")).collect()} == {9007199254740993, None}


def test_an_archive_of_no_pages_is_empty(spark, scratch):
    warc.register(spark)
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch}/archive")
    assert warc.page_records(spark, f"file://{scratch}/archive").collect() == []


def test_very_long_texts_are_formatted(spark):
    rows = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    length = 21_000_000  # JSON readers refuse strings over 20 million characters
    longer = rows.withColumn("text", F.when(F.col("turn") == 1, F.repeat("text", F.lit(length))).otherwise(F.col("text")))
    out = chat.format_records(chat.message_records(longer)).select(F.length(chat.learned_text(F.col("segments"))).alias("n"), F.size("segments").alias("parts"))
    assert tuple(out.first()) == (length, 6)


def test_typed_records_have_the_same_layouts(spark):
    table = spark.createDataFrame([(1, ("s", "q", "a", 3))], "conv_id long, record struct<system: string, prompt: string, response: string, extra: int>")
    as_json = table.withColumn("record", F.to_json("record"))
    assert chat.format_records(table).collect() == chat.format_records(as_json).collect()
    assert chat.format_records(table.withColumn("record", F.struct("record.extra"))).first().formatted is None
