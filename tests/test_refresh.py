"""A refresh is repeatable and all-or-nothing."""

from __future__ import annotations

from starfreight import schemas
from starfreight.plans import star as star_plan
from starfreight.sources.storage import new_version


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_gives_identical_tables_and_a_stopped_run_stays_invisible(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    ws = star_plan.Workspace(spark, source, str(tmp_path / "ws"))
    first = star_plan.refresh(ws)
    second = star_plan.refresh(ws)
    assert first != second and ws.star.latest() == second
    a, b = star_plan.read_star(ws, first), star_plan.read_star(ws, second)
    for name in schemas.STAR_TABLES:
        assert _rows(a[name]) == _rows(b[name]), name

    # A run stopped after writing some tables, before its commit marker.
    stopped = new_version()
    ws.star.write(stopped, "dim_date", a["dim_date"].limit(1))
    assert stopped > second
    assert ws.star.latest() == second


def test_transform_alone_matches_refresh(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    ws = star_plan.Workspace(spark, source, str(tmp_path / "ws"))
    staged = star_plan.extract(ws)
    via_transform = star_plan.read_star(ws, star_plan.transform(ws, star_plan.read_staging(ws, staged)))
    via_refresh = star_plan.read_star(ws, star_plan.refresh(ws))
    for name in schemas.STAR_TABLES:
        assert _rows(via_transform[name]) == _rows(via_refresh[name]), name
