"""Title rules: variant recordings, collaboration credits and title normalisation.

The variant and collaboration rules are regular expressions evaluated by the
JVM (``rlike``), so they run inside generated code.  Only Unicode
normalisation and full case folding, which Spark has no built-in for, use a
vectorised pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Title keywords that mark a variant recording.  They are joined into one
# unescaped, unanchored, case-insensitive pattern, so "ver." means "ver" plus
# any one character and every keyword also matches inside words.
VARIANT_KEYWORDS = (
    "japanese ver",
    "japanese version",
    "jp ver",
    "remix",
    "mix",
    "edit",
    "rework",
    "remake",
    "live",
    "acoustic",
    "instrumental",
    "inst",
    "cover",
    "ver.",
)

# Java flags: i = ignore case, u = Unicode case folding, d = only "\n" ends a
# line, so "." matches every character but a line feed.
_VARIANT_FLAGS = "(?iud)"


def variant_pattern(keywords=VARIANT_KEYWORDS, mode: str = "regex") -> str:
    """The Java regex for the variant rule.

    ``mode='regex'`` keeps the keywords as unescaped pattern pieces matching
    inside words (the saved catalog's rule); ``mode='word'`` escapes them and
    matches whole words only.
    """
    if mode == "regex":
        return _VARIANT_FLAGS + "|".join(keywords)
    if mode == "word":
        body = "|".join(re.escape(k) for k in keywords)
        return f"(?iuU)(?<![\\p{{L}}\\p{{N}}_])(?:{body})(?![\\p{{L}}\\p{{N}}_])"
    raise ValueError(f"unknown mode {mode!r}")


def is_variant(title: Column | str, keywords=VARIANT_KEYWORDS, mode: str = "regex") -> Column:
    """True when the title matches the variant rule; a null title is never a variant."""
    t = F.col(title) if isinstance(title, str) else title
    return F.coalesce(t.rlike(variant_pattern(keywords, mode)), F.lit(False))


def keyword_matches(title: Column | str, keyword: str) -> Column:
    """Whether one variant keyword (as a pattern piece) matches the title."""
    t = F.col(title) if isinstance(title, str) else title
    return F.coalesce(t.rlike(_VARIANT_FLAGS + keyword), F.lit(False))


# A collaborator credit: "feat." or "ft." at the start or after a character
# that is not a letter, number or underscore, or "(with " / "[with " followed
# by white space.  (?U) makes \s match Unicode white space.
COLLAB_PATTERN = r"(?iuU)(?:^|[^\p{L}\p{N}_])(?:feat|ft)\.|[(\[]with\s"


def is_collab(title: Column | str) -> Column:
    """True when the title credits a collaborator; null for a null title."""
    t = F.col(title) if isinstance(title, str) else title
    return t.rlike(COLLAB_PATTERN)


def normalize_title_text(s: str | None) -> str | None:
    """NFC, full case folding, trimmed, inner white-space runs collapsed to one space."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_title_text` over an Arrow batch."""
    return titles.map(normalize_title_text, na_action="ignore")


# Words that end the name of a version, such as "2011 Remaster" or "Japanese Ver."
_VERSION_WORDS = (
    r"ver|version|remix|mix|edit|rework|reworked|re:worked|remake|acoustic|inst|instrumental|cover|demo"
    r"|sped up|slowed|remaster|remastered"
)
# After "with", these go on with the song's name; anything else is taken for an artist.
_NOT_ARTISTS = r"me|you|us|him|her|them|it|my|your|our|his|their|this|that|a|an|the|no|or|out|love"


def _tag_pattern(char: str) -> str:
    """Matches a whole part of a title that is a version tag or a credit; ``char`` matches one character of it."""
    end = r"(?![\p{L}\p{N}])"
    return (
        rf"\s*(?:(?:{char}*(?<![\p{{L}}\p{{N}}]))?(?:{_VERSION_WORDS})\.?(?:\s+[0-9]{{4}})?"
        rf"|(?:sped up|slowed)\s*[+&]{char}*"
        rf"|live(?:\s+(?:at|in|from|on|session|sessions|performance|[0-9]){end}{char}*)?"
        rf"|(?:feat|ft){end}{char}*"
        rf"|with\s+(?!(?:{_NOT_ARTISTS}){end}){char}+)\s*"
    )


def song_key(title: Column) -> Column:
    """A key naming the song behind a title, for finding differently written variants.

    Drops bracketed parts and `` - suffix`` parts that are version tags or
    credits, and trailing ``feat.``/``ft.`` credits, then applies
    :func:`normalize_title` and turns punctuation and symbols into single
    spaces.  Other brackets and suffixes belong to the name: "Home (Where We
    Live)" and "Stay (With Me)" are songs of their own.  A title that would
    leave nothing keeps its normalised form.
    """
    dash = r"\s[-–—~]\s"
    t = F.regexp_replace(title, rf"(?iU)[(\[]{_tag_pattern(r'[^)\]]')}[)\]]", " ")
    t = F.regexp_replace(t, rf"(?isU){dash}{_tag_pattern(f'(?:(?!{dash}).)')}(?={dash}|\z)", " ")
    t = F.regexp_replace(t, r"(?isU)(^|\s)(feat|ft)\.?\s.*\z", " ")
    key = F.trim(F.regexp_replace(normalize_title(t), r"(?U)[\p{P}\p{S}\s]+", " "))
    return F.when(key == "", normalize_title(title)).otherwise(key)
