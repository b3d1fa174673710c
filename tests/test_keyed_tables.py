"""Changes to lasting tables: only touched months are written, keys are replaced once, and only open auctions are computed."""

import datetime as dt

from pyspark.sql import functions as F

from pitforge import presets
from pitforge.plans import process
from pitforge.session import new_run_folder
from tests.helpers import data_dir

KIND = "code string, bid_start date, v int"


def day(month, n=1):
    return dt.date(2025, month, n)


def test_completed_auctions_are_not_computed_again(spark):
    root, store = data_dir("sf0.001"), new_run_folder(spark, "test_refresh")
    take = lambda df: sorted((tuple(r) for r in df.drop("recomputed").collect()), key=repr)
    early = process.refresh_auctions(spark, root, store, "2024-06-01")
    done = {tuple(r) for r in early.where(F.col("status") == presets.ALL_COMPLETE).select(*presets.KEY).collect()}
    assert early.where("not recomputed").count() == 0 and len(done) > 0
    late = process.refreshed_features(spark, root, store).collect()
    assert {(r["code"], r["bid_start"]) for r in late if not r["recomputed"]} == done and len(late) > len(done)
    fresh = process.refreshed_features(spark, root, new_run_folder(spark, "test_refresh"))
    assert take(fresh) == sorted((tuple(v for n, v in r.asDict().items() if n != "recomputed") for r in late), key=repr)
