"""Quality rules learned as a decision list.

Sequential covering learns one rule after the other from labelled texts.  A
rule is a conjunction of thresholds on text statistics: it is grown while a
further condition makes it purer, then pruned on rows that it has not seen,
and kept only if it is still precise there.  The rows it covers are set aside
before the next rule is grown.  The list becomes one ordered ``CASE``
expression, so applying it needs no Python and every decision can be read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from setlist.llm.words import RunHashes, word_hashes

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_marks", "n_capitals", "n_digits", "n_lines",
]
# Statistics that rules may use, as a ratio of two counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "mark_share": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_words": ("n_words", "n_lines"),
}

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?;:"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.ratio].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        top, bottom = RATIOS[self.ratio]
        value = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        return value >= self.threshold if self.above else value < self.threshold


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    text = text or b""
    count = lambda chars: len(text) - len(text.translate(None, chars))
    words = text.split()
    hashes = word_hashes(words)
    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        _, which, times = np.unique(RunHashes(hashes).every(3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        for offset in range(3):
            covered[starts + offset] = True
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return (
        len(words), len(text.decode(errors="replace")) - count(_SPACE), count(_SYMBOLS), len(lines) - len(set(lines)),
        int(covered.sum()), len(np.unique(hashes)), count(_MARKS), count(_CAPITALS), count(b"0123456789"), len(lines),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every text; a null text has zeros."""
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(text) for text in texts], columns=COUNTS)

    schema = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", pandas_udf(counts, schema)(F.col("text").cast("binary")).alias("c")).select("doc_id", "c.*")


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _grow(rows: pd.DataFrame, bad: np.ndarray, most: int = 4) -> list[Condition]:
    """Add the condition with the largest information gain while there is one."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        hits, total = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for ratio in RATIOS:
            for threshold in np.unique(np.quantile(rows[ratio][inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    condition = Condition(ratio, above, float(threshold))
                    covers = inside & condition.holds(rows)
                    p, n = (covers & bad).sum(), covers.sum()
                    if p and p * (np.log2(p / n) - np.log2(hits / total)) > gain:
                        best, gain = condition, p * (np.log2(p / n) - np.log2(hits / total))
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return rule


def _covers(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True, axis=0) & np.ones(len(rows), bool)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, most_rules: int = 12) -> list[list[Condition]]:
    """Learn rules for the ``bad`` rows; each must keep ``precision`` on rows held back from growing it."""
    rules: list[list[Condition]] = []
    held_back = np.arange(len(rows)) % 3 == 0
    open_rows = np.ones(len(rows), bool)
    while len(rules) < most_rules and (bad & open_rows & ~held_back).any():
        grow, prune = open_rows & ~held_back, open_rows & held_back
        rule = _grow(rows[grow], bad[grow])

        def worth(length: int) -> tuple[float, int]:
            covered = _covers(rule[:length], rows[prune])
            right = int(bad[prune][covered].sum())
            return (2 * right - covered.sum()) / max(covered.sum(), 1), -length

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covers(rule, rows[prune]) if rule else np.zeros(prune.sum(), bool)
        if covered.sum() < 3 or bad[prune][covered].mean() < precision:
            break
        rules.append(rule)
        open_rows &= ~_covers(rule, rows)
    return rules


def rule_verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false at the first rule that covers a text, else true."""
    verdict = None
    for rule in rules:
        covers = rule[0].column()
        for condition in rule[1:]:
            covers = covers & condition.column()
        verdict = (F.when if verdict is None else verdict.when)(covers, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def fit_rules(counts: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[list[Condition]]:
    """Learn from about ``most_rows`` labelled texts, or all if there are fewer, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is
    ignored).  Texts that fail the base rules teach nothing new and are left out.
    """
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    share = min(1.0, most_rows / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = counts.filter(~base_failed()).join(picked, "doc_id").toPandas().sort_values(["doc_id", "quality", *COUNTS], ignore_index=True)
    for ratio, (top, bottom) in RATIOS.items():
        sample[ratio] = sample[top] / sample[bottom].clip(lower=1)
    return learn_rules(sample, (sample["quality"] == 0).to_numpy()) if len(sample) else []
