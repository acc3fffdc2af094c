"""Many requests for one vessel and many delivered files must not multiply the work."""

import datetime as dt
import glob

import pytest
from wakeline.operators import voyages
from wakeline.operators.cleaning import clean_reports

from .test_cleaning import raw_rows

AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
REPORTS = 3000


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    own = written.get().value() if written.isDefined() else 0
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_few_copies_of_each_report_travel_in_the_search_for_encounters(spark, monkeypatch):
    spread = [  # made-up vessels, each alone in its sea but for one contact
        dict(MMSI=366000001 + i % 50, BaseDateTime=f"2026-05-{1 + i % 28:02d}T{i % 24:02d}:{i % 60:02d}:00", LAT=-60 + i * 0.06, LON=i * 0.17 - 170)
        for i in range(2000)
    ]
    spread.append(spread[0] | {"MMSI": 366000099})
    stored, store = [], voyages.cut_lineage
    monkeypatch.setattr(voyages, "cut_lineage", lambda df: stored.append(df) or store(df))
    assert voyages.vessel_encounters(clean_reports(raw_rows(spark, spread), AT)).count() == 1
    assert 0 < shuffled_rows(stored[-1]._jdf.queryExecution().executedPlan()) < 4 * len(spread)
