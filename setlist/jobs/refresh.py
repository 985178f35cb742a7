"""Incremental refresh of the raw catalog from newly fetched responses.

Catalogs live in versioned folders ``v=<n>`` under one root; a version is only
read once fully written, so a refresh that dies part-way is simply run again.
Each version records the response files it has used, and up to which fetch
time.  A refresh reads the rest of those files and all rows of new files, so a
response counts however late it arrives.

All versions share one ``state``, to which each adds its new rows.  Rows left
there by a refresh that died do no harm: the next one reads their responses
again, and state is a set.  State and catalogs are saved clustered by the ids
they are joined on, in as many parts as ``_committed`` tells, so that a refresh
need not shuffle them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from setlist import schemas, workspace
from setlist.jobs import inputs
from setlist.plans import incremental as inc
from setlist.streaming.sinks import committed_versions

DEFAULT_CUTOFF = "2025-05-16T00:00:00Z"
RESPONSES = ("album_pages", "album_track_pages", "track_details")
_USED = "name string, file string, cutoff string"
_COMMITTED = "parts int"


def _add_state(base: str, state: inc.CatalogState, parts: int) -> inc.CatalogState:
    """Add to the state tables under ``base`` and return them read back, so later steps reuse them."""
    return inc.CatalogState(*[
        workspace.append_clustered(df, f"{base}/{name}", state.KEYS[name], parts) for name, df in state.tables().items()
    ])


def _save(
    spark: SparkSession, base: str, catalog: DataFrame, roster: DataFrame, used: list[tuple], parts: int
) -> DataFrame:
    """Write a version's catalog, its roster and the files it used; ``_committed`` comes last."""
    workspace.append_clustered(catalog, f"{base}/catalog", "track_id", parts)
    workspace.write_table(roster, f"{base}/roster")
    workspace.write_table(spark.createDataFrame(used, _USED), f"{base}/used")
    workspace.write_table(spark.createDataFrame([(parts,)], _COMMITTED), f"{base}/_committed")
    return _catalog(spark, base)


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    """A version's catalog for callers: read as plain files, since grouping a union of clustered tables can
    leave a key twice."""
    return spark.read.schema(schemas.TRACKS_RAW).parquet(f"{base}/catalog")


def _versions(spark: SparkSession, root: str) -> list[int]:
    return committed_versions(spark, root, marker="_committed/_SUCCESS")


def _files(spark: SparkSession, tables_dir: str, name: str, cutoff: str | None) -> list[tuple]:
    return [(name, file, cutoff) for file in inputs.table(spark, tables_dir, name).inputFiles()]


def _unread(spark: SparkSession, tables_dir: str, name: str, used: list[tuple]) -> DataFrame | None:
    """Rows of a response table that no version has used; None if there is no file to read."""
    known = {file: cutoff for table, file, cutoff in used if table == name}
    by_cutoff: dict[str | None, list[str]] = {}
    for _, file, _ in _files(spark, tables_dir, name, None):
        if file not in known or known[file] is not None:
            by_cutoff.setdefault(known.get(file), []).append(file)
    parts = []
    for cutoff, files in by_cutoff.items():
        rows = spark.read.schema(schemas.TABLES[name]).parquet(*files)
        parts.append(rows if cutoff is None else inc.at_or_after(rows, cutoff))
    return reduce(DataFrame.unionByName, parts) if parts else None


def first_build(spark: SparkSession, tables_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build state and catalog from responses fetched before ``cutoff``; persist and stop."""
    roster = inputs.table(spark, tables_dir, "roster")
    used = [entry for name in RESPONSES for entry in _files(spark, tables_dir, name, cutoff)]
    parts = [inc.before(inputs.table(spark, tables_dir, name), cutoff) for name in RESPONSES]
    count = workspace.cluster_count(spark)
    state = _add_state(f"{root}/state", inc.reduce_responses(*parts), count)
    return _save(spark, f"{root}/v=0", inc.catalog_from_state(state, roster), roster, used, count)


def resume(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Fold all responses not used so far into state and catalog, for the roster as it is now."""
    version = max(_versions(spark, root))
    old, base = f"{root}/v={version}", f"{root}/v={max(committed_versions(spark, root, marker='')) + 1}"
    count = spark.read.schema(_COMMITTED).parquet(f"{old}/_committed").first().parts
    old_catalog = workspace.read_clustered(spark, f"{old}/catalog", schemas.TRACKS_RAW, "track_id", count)
    used = [tuple(row) for row in spark.read.schema(_USED).parquet(f"{old}/used").collect()]
    roster, old_roster = inputs.table(spark, tables_dir, "roster"), spark.read.parquet(f"{old}/roster")
    same_roster = roster.exceptAll(old_roster).isEmpty() and old_roster.exceptAll(roster).isEmpty()
    now_used = [entry for name in RESPONSES for entry in _files(spark, tables_dir, name, None)]
    unread = {name: _unread(spark, tables_dir, name, used) for name in RESPONSES}
    if same_roster and all(rows is None for rows in unread.values()):
        return _catalog(spark, old)
    parts = [spark.createDataFrame([], schemas.TABLES[name]) if rows is None else rows for name, rows in unread.items()]
    new_state = _add_state(f"{base}/new", inc.reduce_responses(*parts), count)
    merged = inc.merge_state(_add_state(f"{root}/state", new_state, count))
    if not same_roster:
        return _save(spark, base, inc.catalog_from_state(merged, roster), roster, now_used, count)
    affected = workspace.append_clustered(inc.affected_tracks(merged, new_state), f"{base}/affected", "track_id", count)
    recomputed = inc.catalog_from_state(merged, roster, only_tracks=affected)
    return _save(spark, base, inc.upsert_catalog(old_catalog, recomputed, affected), roster, now_used, count)


def incremental_catalog_refresh(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build from responses before ``cutoff``, stop, then resume with the rest."""
    root = workspace.job_dir(spark, "incremental_catalog")
    first_build(spark, tables_dir, root, cutoff)
    return resume(spark, tables_dir, root)
