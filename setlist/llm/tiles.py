"""Comparing the members of a group with each other in pairs of bounded tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tile_pairs(tile: Column, tiles: Column, within: bool) -> Column:
    """Numbers of the tile pairs that a member of ``tile`` takes part in, out of ``tiles`` tiles.

    Any two members meet in exactly one pair if ``within`` adds a pair of each
    tile with itself; without it, members of one tile meet in every pair.
    """
    others = F.sequence(F.lit(0), tiles - 1)
    if not within:
        others = F.filter(others, lambda other: (other != tile) | (tiles == 1))
    return F.transform(others, lambda other: F.least(other, tile) * tiles + F.greatest(other, tile))
