"""Secrets in texts, told from examples by who uses them.

Patterns alone cannot tell a live credential from one that every tutorial
copies.  So every candidate string is hashed, and the corpus is asked how many
owners and how many repositories have it.  A string that many owners share is
an example; one that belongs to few looks live.

Assignments, access keys and long hexadecimal strings are always reported.
Other random-looking strings are reported only if they look live.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from setlist.llm.batches import prepare
from setlist.llm.membership import split_by_id

KINDS = ["assign", "access", "hex", "random"]
ALWAYS = 3  # so many of the kinds are reported whoever uses them

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

FOUND = "array<struct<start: int, kind: int, end: int, value: long>>"


def looks_random(text: str) -> bool:
    """Upper and lower case letters and digits, with at least 3.5 bits of entropy a character."""
    if not (re.search("[0-9]", text) and re.search("[a-z]", text) and re.search("[A-Z]", text)):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= 3.5


def candidates(text: str | None) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, hash of the string)`` of all candidates, in code points."""
    text = text or ""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = [(start, end) for start, _, end, _ in found]
    found += [
        (m.start(), 3, m.end(), m[0]) for m in _RANDOM.finditer(text)
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, end in taken)
    ]
    return [(start, kind, end, xxhash.xxh3_64_intdigest(value) - (1 << 63)) for start, kind, end, value in sorted(found)]


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2) -> DataFrame:
    """Report the secrets of every document.

    ``docs`` has ``doc_id`` (the repository), ``text`` and a column naming the
    owner.  Returns one row per input row: ``doc_id`` and ``secrets``, an array
    ordered by start and kind of ``start``, ``end`` (code points, end
    exclusive), ``kind``, ``owners``, ``repositories`` and ``live`` (at most
    ``most_owners`` owners have the string).  A null or empty text has none.
    Documents without an owner count as one owner; repeated rows count once
    each as repositories.
    """
    prepare(docs.sparkSession)

    def find(texts: pd.Series) -> pd.Series:
        return texts.map(candidates)

    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).alias("owner"),
        pandas_udf(find, FOUND)("text").alias("found"),
    ).checkpoint()
    uses = found.select("owner", F.explode(F.array_distinct("found.value")).alias("value"))
    spread = (
        uses.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    )
    live = F.col("owners") <= most_owners
    judged = (
        found.select("row", F.inline("found")).join(spread, "value")
        .filter((F.col("kind") < ALWAYS) | live)
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))).alias("secrets"))
    )
    named = F.transform("secrets", lambda s: s.withField("kind", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)))
    nothing = F.array().cast("array<struct<start:int,kind:string,end:int,owners:long,repositories:long,live:boolean>>")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce(named, nothing).alias("secrets"))


def mask_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Replace each span of code points, overlapping ones together, by a placeholder."""
    out = []
    for text, found in zip(texts, spans):
        if text is not None and found is not None and len(found):
            kept, at = [], 0
            for span in found:
                if span["start"] >= at:
                    kept += [text[at:span["start"]], "[secret]"]
                at = max(at, span["end"])
            text = "".join(kept) + text[at:]
        out.append(text)
    return pd.Series(out, dtype=object)


def mask_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2) -> DataFrame:
    """Return ``docs`` as ``doc`` (the row) with ``[secret]`` in place of every reported secret.

    Secrets are found again by a hash of id and text, so rows without an id and
    rows that share one are masked each by its own text.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_secrets(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text", F.col(owner).alias("owner")), "owner", most_owners)
    spans = found.filter(F.size("secrets") > 0).groupBy("doc_id").agg(F.first("secrets").alias("secrets")).select(F.col("doc_id").alias("of"), "secrets")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.struct("doc_id", key.alias("key")).alias("id"))
    with_secrets, others = split_by_id(rows, "key", spans.select("of.key"))
    masked = with_secrets.join(spans, F.col("id").eqNullSafe(F.col("of")), "left").select(
        F.when(F.col("secrets").isNull(), F.col("doc")).otherwise(
            F.col("doc").withField("text", pandas_udf(mask_spans, "string")("doc.text", "secrets"))
        ).alias("doc")
    )
    return masked.unionByName(others.select("doc"))
