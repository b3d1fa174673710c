"""The daily run resumes from stored stages, keeps its tables and models in a store, and scores with champions."""

from threading import Barrier

import pytest

from pitforge import presets
from pitforge.operators import models
from pitforge.plans import process, stages
from pitforge.session import new_run_folder
from tests.helpers import data_dir
LABEL = presets.LABELS[0]


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def test_feature_tables_are_computed_side_by_side(spark, monkeypatch):
    met = Barrier(len(process.FEATURE_JOBS), timeout=120)  # passed only by jobs that run at the same time

    def together(job):
        def run(*args):
            met.wait()
            return job(*args)
        return run

    for name, job in process.FEATURE_JOBS.items():
        monkeypatch.setitem(process.FEATURE_JOBS, name, together(job))
    assert process.refresh_auctions(spark, data_dir("sf0.001"), new_run_folder(spark, "test_refresh")).count() > 0
