"""Model stage: retrain gate, permutation importance, parameter search, holdout, promotion and scoring.

Models are forests grown by :mod:`pitforge.operators.boosting`. All labels, folds and trials of one step grow together.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.numeric import half_even, is_infinite
from pitforge.functions.yeojohnson import psi
from pitforge.operators import boosting, ordering
from pitforge.operators.boosting import ALL_ROWS, Forest, Job, TreeParams
from pitforge.operators.power import inverse_value
from pitforge.operators.preparation import finite

ANCHOR = presets.KEY


# ---------------------------------------------------------------- gate

def retrain_due(bid_info: DataFrame, last_count: int | None, threshold: int = presets.RETRAIN_THRESHOLD) -> DataFrame:
    """One row: completed auctions (before any incomplete-row filter), the count at the
    last training (0 without history) and whether the difference reaches ``threshold``."""
    last = int(last_count or 0)
    done = bid_info.agg(F.count_if(F.col("status") == presets.ALL_COMPLETE).cast("long").alias("completed"))
    return done.select("completed", F.lit(last).cast("long").alias("last_count"),
                       ((F.col("completed") - F.lit(last)) >= threshold).alias("due"))


# ---------------------------------------------------------------- scoring metrics

def fold_rmse(preds: DataFrame, actual: str = "actual", pred: str = "pred", by: tuple[str, ...] = ("fold",)) -> DataFrame:
    """Per fold (and whatever else ``by`` names): RMSE over rows with a non-NULL actual, and whether any prediction is
    NULL, NaN or infinite."""
    bad = F.col(pred).isNull() | F.isnan(F.col(pred)) | is_infinite(F.col(pred))
    err = F.when(F.col(actual).isNotNull() & ~bad, F.pow(F.col(pred) - F.col(actual), 2))
    return preds.groupBy(*by).agg(F.sqrt(F.avg(err)).alias("rmse"), F.max(bad.cast("int")).alias("bad"))


def cv_score(preds: DataFrame, actual: str = "actual", pred: str = "pred", failed: float = 9999.0,
             by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of the fold RMSEs; ``failed`` when any prediction is non-finite. One row, or one for each value of ``by``."""
    per = fold_rmse(preds, actual, pred, (*by, "fold")).groupBy(*by)
    return per.agg(F.when(F.max("bad") == 1, F.lit(failed)).otherwise(F.avg("rmse")).alias("cv_rmse"))


def rmse(preds: DataFrame, actual: str = "actual", pred: str = "pred") -> DataFrame:
    """``n`` (rows with a non-NULL actual) and RMSE (NULL when ``n`` is 0). One row."""
    ok = F.col(actual).isNotNull()
    return preds.agg(F.count_if(ok).cast("long").alias("n"),
                     F.sqrt(F.avg(F.when(ok, F.pow(F.col(pred) - F.col(actual), 2)))).alias("rmse"))


# ---------------------------------------------------------------- permutation importance

def shuffled(position: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of the positions 0 to ``size`` goes in a permutation drawn by ``key``; nothing has to be sorted."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out, open_ = position.astype(np.uint64), np.arange(len(position))
    while len(open_):
        left, right = out[open_] >> np.uint64(half), out[open_] & mask
        for turn in range(4):  # each turn can be undone, so different positions stay different
            z = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((z ^ (z >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(40)) & mask
        out[open_] = left << np.uint64(half) | right
        open_ = open_[out[open_] >= size]  # those that left the range go on until they are back
    return out.astype(np.int64)


def permutation_importance(train: DataFrame, features: list[str], targets: list[str], folds: int = presets.CV_FOLDS,
                           params: TreeParams | None = None, repeats: int = presets.IMPORTANCE_REPEATS) -> DataFrame:
    """``target, feature, importance``: by how much the mean absolute error on validation rows rises when one feature is
    shuffled among them, over all ``repeats`` and averaged over the time folds.

    Each repeat gives a validation row a donor, another row of its fold. Only trees that use a feature are scored again
    with the donor's value.
    """
    rows = ordering.fold_bits(train, folds)
    data = boosting.binned(rows, features, targets, train="trains", valid="validates")
    jobs = [Job(t, k, tuple(range(len(features))), params or TreeParams(**presets.IMPORTANCE_MODEL))
            for t in range(len(targets)) for k in range(folds)]
    grown = boosting.forests(boosting.grow(data, jobs), features, data.edges)
    models = {(jobs[m].target, jobs[m].fold): forest for m, forest in grown.items()}
    valid = rows.where("validates > 0").select(F.log2("validates").cast("int").alias("fold"), "position", F.array(*[finite(c) for c in features]).alias("x"),
                                               F.array(*[finite(c) for c in targets]).alias("y"))
    ranges = {r["fold"]: (r["first"], r["n"]) for r in valid.groupBy("fold").agg(F.min("position").alias("first"), F.count("*").alias("n")).collect()}

    def with_donors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                first, n = ranges[fold]
                for r in range(repeats):
                    yield part.assign(donor=first + shuffled(part["position"].to_numpy() - first, n, r))

    def rises(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                x, donor, y = (np.stack(part[n]).astype(float) for n in ("x", "donor_x", "y"))
                out = []
                for t in range(len(targets)):
                    known = np.isfinite(y[:, t])
                    if (t, fold) not in models or not known.any():
                        continue
                    forest, own = models[t, fold], x[known]
                    before = forest.each(own)
                    error = forest.base + before.sum(axis=0) - y[known, t]
                    for f in range(len(features)):
                        using = forest.uses(f)
                        swapped = own.copy()
                        swapped[:, f] = donor[known, f]
                        change = forest.sums(swapped, using) - before[using].sum(axis=0) if using.any() else 0.0
                        out.append((t, features[f], fold, float((np.abs(error + change) - np.abs(error)).sum()), int(known.sum())))
                yield pd.DataFrame(out, columns=["number", "feature", "fold", "rise", "n"])

    paired = valid.mapInPandas(with_donors, "fold int, position long, x array<double>, y array<double>, donor long").join(
        valid.select(F.col("position").alias("donor"), F.col("x").alias("donor_x")), "donor")
    by_fold = (paired.mapInPandas(rises, "number int, feature string, fold int, rise double, n long")
               .groupBy("number", "feature", "fold").agg((F.sum("rise") / F.sum("n")).alias("rise")))
    return by_fold.groupBy("number", "feature").agg(F.avg("rise").alias("importance")).select(
        F.element_at(F.array(*[F.lit(t) for t in targets]), F.col("number") + 1).alias("target"), "feature", "importance")


# ---------------------------------------------------------------- search and refit

def sample_params(preset: dict, rng: random.Random, tree_cap: int | None = None) -> TreeParams:
    """One random draw from a preset's ranges (integers for integer ranges)."""
    def draw(v):
        if isinstance(v, tuple):
            return (rng.randint if isinstance(v[0], int) else rng.uniform)(*v)
        return v
    params = TreeParams(**{name: draw(v) for name, v in preset.items()})
    return params if tree_cap is None else TreeParams(**{**asdict(params), "trees": min(params.trees, tree_cap)})


@dataclass
class LabelTransform:
    """Optional Yeo-Johnson (lambda, mean, std) of a label; None means identity."""
    params: tuple[float, float, float] | None = None

    def forward(self, c: str) -> Column:
        return finite(c) if self.params is None else transformed(c, self.params)

    def inverse(self, c) -> Column:
        if self.params is None:
            return F.col(c) if isinstance(c, str) else c
        return inverse_value(c, *self.params)


def transformed(c: str, params: tuple[float, float, float]) -> Column:
    lam, mean, std = params
    return (psi(finite(c), lam) - F.lit(mean)) / F.lit(std if std and std > 0 else 1.0)


@dataclass
class Target:
    """What a label's model learns: the label, its transform, the column that holds it transformed, and the features."""
    label: str
    transform: LabelTransform
    column: str
    features: list[str]


def search_trials(train: DataFrame, targets: list[Target], trials: int, folds: int = presets.CV_FOLDS, tree_cap: int | None = None,
                  seed: int = 42, presets_map: dict | None = None) -> DataFrame:
    """``label, preset, trial, cv_rmse`` and the parameters of every trial.

    ``trials`` settings are drawn from every preset for each label. All of them grow together, once per time fold, and are
    scored on the fold's validation rows on the label's original scale (9999 if any prediction is not finite).
    """
    columns = sorted({c for t in targets for c in t.features})
    rows = ordering.fold_bits(train, folds)
    data = boosting.binned(rows, columns, [t.column for t in targets], train="trains", valid="validates")
    jobs, about = [], []
    for number, target in enumerate(targets):
        rng = random.Random(seed)
        for name, preset in (presets_map or presets.MODEL_PRESETS).items():
            for trial in range(trials):
                params = sample_params(preset, rng, tree_cap)
                for fold in range(folds):
                    about.append((len(jobs), target.label, name, trial, fold, *asdict(params).values()))
                    jobs.append(Job(number, fold, tuple(columns.index(c) for c in target.features), params))
    spark = train.sparkSession
    facts = spark.createDataFrame(about, "model int, label string, preset string, trial int, fold int, trees int, depth int, step double, "
                                         "row_sample double, column_sample double, min_rows int, min_gain double")
    actual = rows.where("validates > 0").select(F.col("seq").alias("id"), *[F.col(t.label).cast("double").alias(f"_{i}") for i, t in enumerate(targets)])
    scored = boosting.grow(data, jobs, held_out=True).join(F.broadcast(facts), "model").join(actual, "id")

    def by_label(value) -> Column:
        return F.coalesce(*[F.when(F.col("label") == t.label, value(i, t)) for i, t in enumerate(targets)])

    scored = scored.withColumns({"actual": by_label(lambda i, t: F.col(f"_{i}")), "pred": by_label(lambda i, t: t.transform.inverse("raw"))})
    own = [c for c in facts.columns if c not in ("model", "fold")]
    return cv_score(scored, by=tuple(own)).select("label", "preset", "trial", "cv_rmse", *own[3:])


def fit(train: DataFrame, targets: list[Target], params: list[TreeParams]) -> list[Forest | None]:
    """One model for each target, grown on all rows that have it; None without any such row."""
    columns = sorted({c for t in targets for c in t.features})
    data = boosting.binned(train, columns, [t.column for t in targets])
    jobs = [Job(n, ALL_ROWS, tuple(columns.index(c) for c in t.features), p) for n, (t, p) in enumerate(zip(targets, params, strict=True))]
    grown = boosting.forests(boosting.grow(data, jobs), columns, data.edges)
    return [grown[n].using(t.features) if n in grown else None for n, t in enumerate(targets)]


@dataclass
class Bundle:
    """What scoring needs: the forest, the transforms of its features and label, and where the model comes from."""
    label: str
    forest: Forest
    feature_params: dict[str, tuple[float, float, float]]
    label_params: tuple[float, float, float] | None
    preset: str = ""
    tree_params: dict = field(default_factory=dict)
    cv_rmse: float | None = None
    rmse: float | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree and a line of JSON for the rest, in a folder that must be new."""
        trees = [(n, f.tolist(), c.tolist(), v.tolist()) for n, (f, c, v) in enumerate(zip(self.forest.feature, self.forest.cut, self.forest.value, strict=True))]
        spark.createDataFrame(trees, "tree int, feature array<int>, cut array<double>, value array<double>").coalesce(1).write.parquet(f"{path}/trees")
        meta = {**{k: v for k, v in self.__dict__.items() if k != "forest"}, "features": self.forest.features, "base": self.forest.base}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Bundle:
        meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
        trees = spark.read.parquet(f"{path}/trees").toPandas().sort_values("tree")
        forest = Forest(meta.pop("features"), meta.pop("base"), *(np.stack(trees[n]) for n in ("feature", "cut", "value")))
        meta["feature_params"] = {k: tuple(v) for k, v in meta["feature_params"].items()}
        return Bundle(forest=forest, **{**meta, "label_params": tuple(meta["label_params"]) if meta["label_params"] else None})

    def raw(self) -> Column:
        """The prediction on the transformed scale, from untransformed columns."""
        return self.forest.predict(*[transformed(c, self.feature_params[c]) if c in self.feature_params else c for c in self.forest.features])


def score(df: DataFrame, bundles: dict[str, Bundle], digits: int | None = 4) -> DataFrame:
    """Adds ``pred_<label>`` on the original scale for every label that has a bundle, in one pass over the rows."""
    scored = df.withColumns({f"pred_{lab}": b.raw() for lab, b in bundles.items()})
    back = {f"pred_{lab}": LabelTransform(b.label_params).inverse(f"pred_{lab}") for lab, b in bundles.items()}
    return scored.withColumns({c: v if digits is None else half_even(v, digits) for c, v in back.items()})


def promote(champion_rmse: float | None, challenger_rmse: float | None,
            margin: float = presets.PROMOTION_MARGIN) -> bool:
    """Replace the champion only when ``challenger < (1 - margin) * champion``; no champion
    counts as infinity and a missing challenger is never promoted."""
    if challenger_rmse is None:
        return False
    if champion_rmse is None:
        return True
    return challenger_rmse < (1.0 - margin) * champion_rmse


def promotion_table(registry: DataFrame, challengers: DataFrame, completed: Column | int,
                    margin: float = presets.PROMOTION_MARGIN) -> DataFrame:
    """Per label: champion and challenger RMSE, whether promoted, the new registry RMSE and
    the completed-row count recorded with it. ``registry``: ``label, champion_rmse``;
    ``challengers``: ``label, challenger_rmse``."""
    done = completed if isinstance(completed, Column) else F.lit(int(completed))
    joined = challengers.join(registry, on="label", how="full")
    promoted = F.coalesce(F.col("challenger_rmse") < F.lit(1.0 - margin) * F.coalesce(
        F.col("champion_rmse"), F.lit(float("inf"))), F.lit(False))
    return joined.select("label", "champion_rmse", "challenger_rmse", promoted.alias("promoted"),
                         F.when(promoted, F.col("challenger_rmse")).otherwise(F.col("champion_rmse")).alias("new_rmse"),
                         done.cast("long").alias("completed"))
