"""Shape of the batch plans: no pairs of rows, no Python in the row path, and pruned scans."""

import contextlib
import inspect
import io

import pytest

from bridgeledger.plans import queries

#: Operators that pair every row with every other, or send rows through Python workers.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

REPORTS = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_every_report_is_checked():
    assert len(REPORTS) > 50


@pytest.mark.parametrize("name", REPORTS)
def test_batch_plan_has_no_pairs_and_no_python(spark, book_small, name):
    plan = _plan(getattr(queries, name)(spark, book_small))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_round_ups_read_only_the_columns_they_use(spark, book_small):
    plan = _plan(queries.roundup_savings(spark, book_small))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:")]
    assert scans and all("description" not in s and "received_at" not in s for s in scans)
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters:")]
    assert pushed and all("LessThan(amount" in p and "IsNotNull(category)" in p for p in pushed)
