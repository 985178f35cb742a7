"""Per-track measures: song age, playing time and the staying index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release years are counted as of this year unless a job says otherwise.
DEFAULT_AS_OF_YEAR = 2025


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def song_age_years(release_year: Column | str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> Column:
    """Calendar years since release; month and day are ignored, later years give negatives."""
    return (F.lit(as_of_year) - _as_col(release_year)).cast("bigint")


def duration_min(duration_ms: Column | str) -> Column:
    """Unrounded minutes with a missing duration counted as 0 (the saved catalog's column)."""
    return F.coalesce(_as_col(duration_ms), F.lit(0)) / F.lit(60000.0)


def minutes(duration_ms: Column | str) -> Column:
    """Minutes for analysis: null stays null so that means are not dragged to zero."""
    return _as_col(duration_ms) / F.lit(60000.0)


def staying_index(popularity: Column | str, age: Column | str) -> Column:
    """Popularity discounted by age, ``popularity / (1 + age)``.

    Missing popularity counts as 0.  A negative age (release after the as-of
    year) gives null instead of a division by zero or a sign flip.
    """
    a = _as_col(age)
    value = F.try_divide(F.coalesce(_as_col(popularity), F.lit(0)).cast("double"), F.lit(1) + a)
    return F.when(a >= 0, value)
