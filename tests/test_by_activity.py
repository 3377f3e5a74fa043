"""Telemetry in buckets gives the same answers, and its plans do not gather activities again."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from stridelake.plans import queries as q
from stridelake.plans.telemetry_analytics import km_splits, power_curve
from stridelake.sinks.by_activity import store_by_activity
from tests.conftest import data_dir


def gathers_activities(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "hashpartitioning(activity_id" in plan


def test_windows_read_the_stored_table_without_a_shuffle(spark, workdir):
    folder, run = data_dir("sf0.001"), uuid.uuid4().hex[:8]
    fit = q.fit_records(spark, folder)
    stored = store_by_activity(fit, f"fit_{run}", f"{workdir}/fit", 4)
    for job in (power_curve, km_splits):
        assert gathers_activities(job(fit)) and not gathers_activities(job(stored)), job.__name__
        assert sorted(map(str, job(stored).collect())) == sorted(map(str, job(fit).collect()))
    with pytest.raises(AnalysisException):
        store_by_activity(fit, f"fit_{run}", f"{workdir}/again", 4)
    spark.sql(f"DROP TABLE fit_{run}")
