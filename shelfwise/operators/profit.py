"""Profit labels, the model input table, and forest tuning and prediction on Spark ML.

Labels come from the profit ledger of first-party SKUs; features are the
coded attributes and the standardised price of every SKU (own,
marketplace and competitor).  One forest is fitted across all categories
of a run, with the category code as a feature, so a run with thousands
of categories is still a handful of distributed fits rather than one
local fit per category.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import normalise_value, unit_hash
from shelfwise.operators import features as fe
from shelfwise.operators.forest_search import fit_forest, trial_errors
from shelfwise.sources.storage import materialize

# ------------------------------------------------------------------- labels

def _ledger_window(ledger: DataFrame, start, end) -> DataFrame:
    return ledger.filter(F.col("dt").between(F.lit(start), F.lit(end)))


def observed_profit_rate(ledger: DataFrame, start, end) -> DataFrame:
    """Per SKU the mean of row rates ``100 * profit / gmv`` (a mean of ratios).

    Rows with zero gmv or NULL profit are skipped; repeats count.
    """
    r = _ledger_window(ledger, start, end).filter((F.col("gmv") != 0) & F.col("net_profit").isNotNull())
    return r.groupBy("sku_id").agg(F.avg(100 * F.col("net_profit") / F.col("gmv")).alias("profit_rate"),
                                   F.count(F.lit(1)).alias("n_rows"))


def observed_net_profit(ledger: DataFrame, start, end) -> DataFrame:
    """Per SKU the mean net profit of its ledger rows (NULLs ignored)."""
    r = _ledger_window(ledger, start, end)
    out = r.groupBy("sku_id").agg(F.avg("net_profit").alias("net_profit"), F.count("net_profit").alias("n_rows"))
    return out.filter(F.col("n_rows") > 0)


def training_rates(ledger: DataFrame, start, end) -> DataFrame:
    """Ledger rows fit for training: gmv above 1, profit below gmv and not zero, with the row rate."""
    r = _ledger_window(ledger, start, end).filter(
        (F.col("gmv") > 1) & F.col("net_profit").isNotNull() & (F.col("net_profit") < F.col("gmv"))
        & (F.col("net_profit") != 0))
    return r.select("sku_id", "cid3", "dt", (100 * F.col("net_profit") / F.col("gmv")).alias("rate"))


def trimmed_profit_rate(rates: DataFrame, trim_above: int = 5000) -> DataFrame:
    """Trimmed mean rate per SKU, used as the training label.

    Trimming applies only when the scope has more than ``trim_above``
    rows: a SKU with at most 4 rows keeps all, 5 to 12 rows drop the single
    highest and lowest, more than 12 drop the 2 highest and 3 lowest.
    SKUs whose label is 0 are dropped.  The per-SKU window holds one SKU's
    ledger rows, which are bounded by the days in the window.
    """
    total = rates.select(F.count(F.lit(1))).scalar()
    w = Window.partitionBy("sku_id")
    up = Window.partitionBy("sku_id").orderBy(F.col("rate").asc())
    # One ordering numbers the rows from both ends, so among equal rates no
    # row can count as both a lowest and a highest one.
    r = (rates.withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("_lo", F.row_number().over(up)))
    r = r.withColumn("_hi", F.col("_n") - F.col("_lo") + 1)
    n = F.col("_n")
    drop_lo = F.when(n <= 4, 0).when(n <= 12, 1).otherwise(3)
    drop_hi = F.when(n <= 4, 0).when(n <= 12, 1).otherwise(2)
    trim = total > F.lit(trim_above)
    keep = (~trim) | ((F.col("_lo") > drop_lo) & (F.col("_hi") > drop_hi))
    out = r.filter(keep).groupBy("sku_id").agg(F.min("cid3").alias("cid3"), F.avg("rate").alias("label"),
                                                F.count(F.lit(1)).alias("n_used"))
    return out.filter(F.col("label") != 0)


def training_split(products: DataFrame, labelled: DataFrame, seed: int = 101,
                   train_share: float = 0.7) -> DataFrame:
    """Role of each product: 'score', or for labelled first-party products 'train' / 'holdout'.

    The role depends only on the SKU id and the seed, so reruns and any
    partitioning give the same split.
    """
    lab = labelled.select("sku_id").distinct().withColumn("_lab", F.lit(True))
    p = products.join(lab, "sku_id", "left")
    is_lab = (F.col("web_id") == 0) & F.coalesce(F.col("_lab"), F.lit(False))
    role = (F.when(~is_lab, F.lit("score"))
            .when(unit_hash(F.col("sku_id"), seed) < train_share, F.lit("train"))
            .otherwise(F.lit("holdout")))
    return p.select("sku_id", "web_id", is_lab.alias("labelled"), role.alias("role"))


def mape(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Mean absolute percentage error as a fraction; rows with a zero label are skipped."""
    err = F.abs(F.try_divide(F.col(label) - F.col(prediction), F.col(label)))
    return scored.select(F.avg(err)).first()[0]


# ----------------------------------------------------------- model features

@dataclass
class FeatureInputs:
    """The tables a model input is built from."""
    attributes: DataFrame
    brand_map: DataFrame
    skus: DataFrame
    candidates: DataFrame
    lines: DataFrame
    start: object
    end: object


def model_features(inp: FeatureInputs) -> tuple[DataFrame, list[str]]:
    """Coded attributes and standardised price per SKU; returns the table and its feature columns.

    Rows are the SKUs with a price and more than half of their category's
    attribute names.  Attribute names are pivoted only here, over the
    (small, discovered) set of names.
    """
    # The canonical attributes and SKU categories feed every later step;
    # they are materialized once rather than recomputed for each.
    attrs = materialize(fe.canonical_brands(inp.attributes, inp.brand_map, inp.end))
    cats = materialize(fe.sku_category(inp.skus, inp.candidates, inp.end))
    dense = materialize(fe.dense_products(attrs, cats).select("cid3", "sku_id"))
    imputed = fe.impute_attributes(attrs, dense)
    values = materialize(imputed.select("cid3", "sku_id", "attr_name", normalise_value(F.col("value")).alias("value")))
    # Stored, the codes have a known size, so small ones go to the values instead of the values being shuffled.
    codes = materialize(fe.attribute_codes(values))
    coded = values.join(codes, ["cid3", "attr_name", "value"], "inner")
    names = sorted(r[0] for r in attrs.select("attr_name").distinct().collect())
    cols = [f"a{i}" for i in range(len(names))]
    code = lambda n: F.max(F.when(F.col("attr_name") == n, F.col("code")))
    wide = coded.groupBy("cid3", "sku_id").agg(*[F.coalesce(code(n), F.lit(-1)).cast("double").alias(c) for n, c in zip(names, cols)])
    own = fe.realised_price(inp.lines, inp.start, inp.end)
    prices = fe.attach_price(attrs, own, fe.competitor_prices(inp.candidates))
    prices = prices.join(cats, "sku_id", "inner")
    z = fe.standardise_price(prices).select("sku_id", "web_id", "price", F.coalesce("z", F.lit(0.0)).alias("z"))
    out = wide.join(z, "sku_id", "inner").withColumn(
        "cid3_code", F.coalesce(F.expr("try_cast(cid3 AS double)"), F.lit(-1.0)))
    feature_cols = cols + ["z", "cid3_code"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep").transform(out)
    # Every trial of the search reads this table several times; stored once,
    # retries after a lost executor re-read files instead of recomputing the
    # whole feature plan.
    return materialize(assembled), feature_cols


# ------------------------------------------------------------------ fitting

# Search space of the forest: number of trees, depth and minimum rows per leaf.
TREE_RANGE = (10, 500)
DEPTH_RANGE = (1, 10)
LEAF_RANGE = (1, 4)


def sample_trials(n_trials: int, seed: int = 101) -> list[dict]:
    """A seeded random sample of forest settings from the search space."""
    rng = random.Random(seed)
    return [{"numTrees": rng.randint(*TREE_RANGE), "maxDepth": rng.randint(*DEPTH_RANGE),
             "minInstancesPerNode": rng.randint(*LEAF_RANGE)} for _ in range(n_trials)]


#: Used until a search has found better ones for the data at hand.
STANDARD_SETTINGS = {"numTrees": 100, "maxDepth": 8, "minInstancesPerNode": 2}


@dataclass
class Forest:
    """A fitted forest, its settings, and its holdout error beside that of predicting the training mean."""
    model: object
    params: dict
    holdout_mape: float | None
    baseline_mape: float | None
    trials: list[dict] = field(default_factory=list)


def measured_forest(train: DataFrame, holdout: DataFrame, params: dict, label: str = "label", seed: int = 101) -> Forest:
    """Fit a forest on ``train`` and measure it on ``holdout``."""
    train = train.persist()
    mean = train.select(F.avg(label)).first()[0]
    baseline = mape(holdout.select(label, F.lit(mean).alias("prediction")), label) if mean is not None else None
    model = fit_forest(train, params, label, seed)
    train.unpersist()
    return Forest(model, params, mape(model.transform(holdout), label), baseline)


def tune_forest(train: DataFrame, holdout: DataFrame, label: str = "label", n_trials: int = 100,
                seed: int = 101) -> Forest:
    """Pick the settings with the lowest holdout MAPE, and fit them once more on ``train``.

    All trials are measured on a few large forests (see
    :mod:`shelfwise.operators.forest_search`).
    """
    train, holdout = train.persist(), holdout.persist()
    trials = sample_trials(n_trials, seed)
    trials = [{**t, "holdout_mape": e} for t, e in zip(trials, trial_errors(train, holdout, trials, label, seed))]
    best = min(trials, key=lambda t: float("inf") if t["holdout_mape"] is None else t["holdout_mape"])
    forest = measured_forest(train, holdout, {k: v for k, v in best.items() if k != "holdout_mape"}, label, seed)
    forest.trials = trials
    train.unpersist()
    holdout.unpersist()
    return forest


def candidate_universe(candidates: DataFrame, end) -> DataFrame:
    """Current candidates, one row each (greatest ``seq`` at ``end``): active own listings and all competitors'."""
    c = candidates.filter(F.col("dt") == F.lit(end))
    latest = c.groupBy("sku_id").agg(F.max_by(F.struct("web_id", "sku_name", "cid3", "price", "status"), "seq").alias("r"))
    latest = latest.select("sku_id", "r.*")
    return latest.filter((F.col("status") == 3001) | (F.col("web_id") == 2)).select(
        "sku_id", "web_id", "sku_name", "cid3", "price", "status")


def predict_with_observed(universe: DataFrame, observed: DataFrame, value_col: str,
                          feats: DataFrame, model) -> DataFrame:
    """Observed value where it exists, else the model's prediction for SKUs that have features.

    The key travels with the rows through ``transform``, so predictions
    can never be attached to the wrong SKU.
    """
    obs = universe.join(observed.select("sku_id", value_col), "sku_id", "inner").select(
        "sku_id", "web_id", "cid3", F.col(value_col).cast("double").alias(value_col), F.lit("observed").alias("source"))
    need = universe.join(observed.select("sku_id"), "sku_id", "left_anti")
    scored = model.transform(feats.join(need.select("sku_id", F.col("web_id").alias("_w"), F.col("cid3").alias("_c")),
                                        "sku_id", "inner"))
    pred = scored.select("sku_id", F.col("_w").alias("web_id"), F.col("_c").alias("cid3"),
                         F.col("prediction").alias(value_col), F.lit("predicted").alias("source"))
    return obs.unionByName(pred)
