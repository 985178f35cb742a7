"""Physical plans stay JVM-side, push filters into the scan and limit hot groups before shuffles."""

import contextlib
import io

from compare import scale_dir
from setlist.jobs import catalog, inputs
from setlist.plans import analyses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_catalog_build_has_no_python_and_pushes_filters(spark, data_root):
    plan = plan_of(inputs.raw_catalog(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "EqualTo(market,KR)" in plan
    assert "Exchange" in plan


def limits(plan: str) -> list[str]:
    """The argument lines of every WindowGroupLimit node in a formatted plan."""
    blocks = [b for b in plan.split("\n\n") if b.startswith("(") and "WindowGroupLimit" in b.splitlines()[0]]
    return [line for b in blocks for line in b.splitlines() if line.startswith("Arguments:")]


def test_hot_keys_are_limited_in_each_task_before_the_shuffle(spark, data_root):
    plan = plan_of(inputs.clean_catalog(spark, scale_dir("sf0.001")))
    args = limits(plan)
    # The title dedup (common titles and the null title are hot keys) and the
    # detail lookup (retried batches repeat ids) keep one row per key and task
    # before their exchange.
    assert any(a.startswith("Arguments: [track_name#") and a.endswith("Partial") for a in args)
    assert any(a.startswith("Arguments: [track_id#") and a.endswith("Partial") for a in args)
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_uses_partial_limits(spark, data_root):
    plan = plan_of(analyses.top_tracks_per_artist(inputs.clean_catalog(spark, scale_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan


def test_scalar_thresholds_are_subqueries_not_joins(spark, data_root):
    plan = plan_of(analyses.hit_tracks(inputs.clean_catalog(spark, scale_dir("sf0.001"))))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(inputs.table(spark, scale_dir("sf0.001"), "roster").select("artist"))
    assert "ReadSchema: struct<artist:string>" in plan


def window_partitions(plan: str) -> list[str]:
    """The first partition key of every window definition in a plan ("" when unpartitioned).

    A window definition lists partition keys first, then order keys, then the
    frame; a first argument that is an order key or the frame means no keys.
    """
    keys = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0]
        unpartitioned = first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first
        keys.append("" if unpartitioned else first)
    return keys


def test_no_unpartitioned_window_over_track_rows(spark, data_root):
    clean = inputs.clean_catalog(spark, scale_dir("sf0.001"))
    for df in (inputs.raw_catalog(spark, scale_dir("sf0.001")), clean,
               analyses.top_tracks_per_artist(clean), analyses.yearly_top_tracks(clean),
               analyses.popularity_distribution(clean), analyses.duration_box_stats(clean)):
        specs = window_partitions(plan_of(df))
        assert specs and all(spec.strip("[] ") for spec in specs), specs


def test_owners_are_found_without_more_shuffles_than_the_catalog(spark, data_root):
    shuffles = lambda df: plan_of(df).count(") Exchange\n")
    assert 0 < shuffles(catalog.track_owner(spark, scale_dir("sf0.001"))) <= shuffles(inputs.raw_catalog(spark, scale_dir("sf0.001")))
