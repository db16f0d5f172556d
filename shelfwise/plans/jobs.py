"""Jobs: each reads a folder of input tables and returns one result DataFrame.

Every job takes ``(spark, tables_dir)`` and optional parameters; the
analysis window comes from the newest catalogue snapshot (see
:class:`shelfwise.plans.run.Run`).  Jobs build lazy plans; only model
fitting, pivot-value discovery and publishing writes run eagerly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SUBCATEGORY_ATTR, normalise_value, unit_hash
from shelfwise.operators import catalogue as cat
from shelfwise.operators import features as fe
from shelfwise.operators import halo as ha
from shelfwise.operators import orders as od
from shelfwise.operators import profit as pm
from shelfwise.operators import selection as ut
from shelfwise.operators import shops as vs
from shelfwise.operators import switching as sw
from shelfwise.operators import views as cs
from shelfwise.plans.run import Run
from shelfwise.sources.partitions import publish_partitions, read_published
from shelfwise.sources.storage import add_report, job_folder, materialize, read_report
from shelfwise.sources.tables import SCHEMAS, table_path
from shelfwise.streaming import jobs as st


def _run(spark: SparkSession, tables_dir: str, **kw) -> Run:
    return Run(spark, tables_dir, **kw)


def publish(df: DataFrame, spark: SparkSession, job: str, tables_dir: str, keys: list[str],
            columns: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``keys`` into the job's shared folder (replacing only
    those partitions) and return the rows of this run.

    Rows carry the run that published them, so partitions that an earlier run
    wrote and this one has nothing for don't come back.
    """
    path = job_folder(spark, job, tables_dir)
    run = uuid.uuid4().hex
    marked = df.withColumn("published_by", F.lit(run))
    publish_partitions(marked, path, keys)
    return read_published(spark, path, marked.schema).filter(F.col("published_by") == F.lit(run)).select(*columns)


def _publish_dated(df: DataFrame, spark: SparkSession, job: str, tables_dir: str, run_date,
                   columns: list[str]) -> DataFrame:
    """Publish ``df`` as the run date's partition only and return that partition."""
    out = publish(df.withColumn("dt", F.lit(run_date)), spark, job, tables_dir, ["dt"], columns + ["dt"])
    return out.filter(F.col("dt") == F.lit(run_date)).select(*columns)


# ---------------------------------------------------------------- catalogue

def clean_category_tree(spark, tables_dir):
    """One clean hierarchy row per third-level category code."""
    return cat.clean_category_tree(_run(spark, tables_dir).table("categories"))


def sku_channels(spark, tables_dir):
    """Channel and category path of every SKU in the current catalogue."""
    r = _run(spark, tables_dir)
    return cat.sku_channels(r.table("skus"), r.end)


def sku_brand_map(spark, tables_dir):
    """One standard brand per own or marketplace SKU."""
    r = _run(spark, tables_dir)
    return cat.sku_brand_map(r.table("sku_attributes"), r.table("brands"))


def subcategory_members(spark, tables_dir, attr_name: str = SUBCATEGORY_ATTR):
    """SKUs of each sub-category defined by one attribute's value."""
    r = _run(spark, tables_dir)
    return cat.subcategory_members(r.table("sku_attributes"), r.table("skus"), r.end, attr_name)


def sku_mean_list_price(spark, tables_dir):
    """Mean listed price over all history of each current SKU."""
    r = _run(spark, tables_dir)
    return cat.sku_mean_list_price(r.table("candidates"), r.table("skus"), r.end)


# ------------------------------------------------------------------- orders

def valid_order_lines(spark, tables_dir):
    """Valid order lines of the analysis window."""
    r = _run(spark, tables_dir)
    return od.valid_order_lines(r.table("order_lines"), r.start, r.end)


def order_lines_quarantine(spark, tables_dir):
    """Set aside unusable order lines with the first rule they break.

    Clean rows go to a ``dt``-partitioned table and bad rows to a second
    table in the job's shared folder; a report table there has the counts
    per reason.  Returns the quarantined rows.
    """
    r = _run(spark, tables_dir)
    base = job_folder(spark, "order_lines_quarantine", tables_dir)
    counts = od.write_quarantine(r.table("order_lines"), f"{base}/clean", f"{base}/quarantine")
    found = {row["reason"]: row["rows"] for row in counts.collect()}
    add_report(spark, "order_lines_quarantine", tables_dir, [{"reason": reason, "rows": found.get(reason, 0)} for reason in od.QUARANTINE_RULES],
               "reason string, rows bigint")
    return od.quarantined(spark, f"{base}/quarantine").select(
        "parent_order_id", "order_id", "sku_id", "user_id", "dt", "reason")


def order_lines_incremental_load(spark, tables_dir):
    """Load order lines into a ``dt``-partitioned table without repeated rows; rerunnable."""
    r = _run(spark, tables_dir)
    path = job_folder(spark, "order_lines_incremental_load", tables_dir) + "/table"
    return od.load_order_lines(r.table("order_lines"), path)


def approx_distinct_buyers(spark, tables_dir, lg_k: int = 12):
    """Approximate distinct buyers per category and SKU over the year, from mergeable HLL sketches."""
    r = _run(spark, tables_dir)
    v = r.table("order_lines").filter((F.col("valid") == F.lit(True)) & F.col("dt").between(F.lit(r.start), F.lit(r.end))
                                      & (F.col("user_id") != -1))
    return v.groupBy("cid3", "sku_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("buyers"))


# ---------------------------------------------------------------- switching

def _switch_lines(r: Run, non_promo: bool = False) -> DataFrame:
    return sw.switching_lines(r.table("order_lines"), r.table("skus"), r.start, r.end, non_promo=non_promo)


def _channel_lines(r: Run, need_ts: bool = False) -> DataFrame:
    lines = od.valid_order_lines(r.table("order_lines"), r.start, r.end)
    if need_ts:
        lines = lines.filter(F.col("order_ts").isNotNull())
    return cat.filter_channel(lines, r.table("skus"), r.end)


def head_products(spark, tables_dir, head_share: float = 0.8):
    """Per category, the best sellers holding at most ``head_share`` of units."""
    return sw.head_products(_channel_lines(_run(spark, tables_dir)), head_share)


def eligible_items(spark, tables_dir, min_sales: float = 0.0, min_weeks: int = 4):
    """Per category, SKUs with enough sales and selling weeks for switching."""
    r = _run(spark, tables_dir)
    return sw.eligible_items(_channel_lines(r, need_ts=True), r.start, min_sales, min_weeks)


def eligible_shoppers(spark, tables_dir, min_orders: int = 2, max_orders: int | None = 50):
    """Per category, known shoppers with a number of orders within the bounds."""
    return sw.eligible_shoppers(_channel_lines(_run(spark, tables_dir)), min_orders, max_orders)


def user_baskets(spark, tables_dir):
    """Each shopper's baskets per category, numbered by day, with amounts and totals."""
    lines = sw.with_item(_switch_lines(_run(spark, tables_dir)))
    items = sw.basket_items(lines)
    return sw.user_baskets(items, sw.sequence_baskets(items))


def _sku_parts(r: Run, non_promo: bool = False):
    lines = sw.with_item(_switch_lines(r, non_promo))
    return lines, sw.basket_table(lines)


def sku_switching_unadjusted(spark, tables_dir):
    """Next-basket switching between SKUs per category, before adjustments; published by category."""
    r = _run(spark, tables_dir)
    out = sw.unadjusted_switching(sw.with_item(_switch_lines(r)), "sku")
    cols = ["cid3", "src_sku_id", "dst_sku_id", "flow", "switching_prob"]
    return publish(out, spark, "sku_switching_unadjusted", tables_dir, ["cid3"], cols)


def full_price_sku_switching(spark, tables_dir, full_price_ratio: float = 0.95):
    """SKU switching counting only full-price purchases."""
    r = _run(spark, tables_dir)
    lines = sw.switching_lines(r.table("order_lines"), r.table("skus"), r.start, r.end, non_promo=True,
                               full_price_ratio=full_price_ratio)
    return sw.unadjusted_switching(sw.with_item(lines), "sku")


def brand_switching_unadjusted(spark, tables_dir):
    """Next-basket switching between brands per category, before adjustments; published by category."""
    r = _run(spark, tables_dir)
    lines = sw.brand_items(_switch_lines(r), r.table("sku_attributes"), r.table("brands"))
    out = sw.unadjusted_switching(lines, "brand")
    cols = ["cid3", "src_brand_id", "dst_brand_id", "flow", "switching_prob"]
    return publish(out, spark, "brand_switching_unadjusted", tables_dir, ["cid3"], cols)


def shopper_theil_index(spark, tables_dir):
    """Concentration of each shopper's in-scope spend and the complementarity weight."""
    _, baskets = _sku_parts(_run(spark, tables_dir))
    scope = sw.switching_scope(sw.spend_flows(baskets))
    return sw.shopper_concentration(baskets, scope)


def pair_entropy_ratio(spark, tables_dir):
    """Complementarity rate of in-scope SKU pairs bought together."""
    _, baskets = _sku_parts(_run(spark, tables_dir))
    scope = sw.switching_scope(sw.spend_flows(baskets))
    conc = sw.shopper_concentration(baskets, scope)
    out = sw.entropy_ratio(sw.basket_pairs(baskets), conc, scope)
    return out.select("cid3", F.col("src").alias("src_sku_id"), F.col("dst").alias("dst_sku_id"), "cr")


def basket_pair_lift(spark, tables_dir):
    """Lift of SKU pairs sharing a basket and the damping derived from it."""
    _, baskets = _sku_parts(_run(spark, tables_dir))
    out = sw.basket_lift(baskets, sw.pair_counts(sw.basket_pairs(baskets)))
    return out.select("cid3", F.col("src").alias("src_sku_id"), F.col("dst").alias("dst_sku_id"),
                      "n_ab", "lift", "ci")


def _order_switching(r: Run, grain: str, **limits) -> DataFrame:
    sold = sw.sold_lines(r.table("order_lines"), r.table("skus"), r.start, r.end)
    if grain == "sku":
        return sw.eligible_order_switching(sold, r.start, **limits)
    brands = cat.sku_brand_map(r.table("sku_attributes"), r.table("brands"))
    return sw.eligible_order_switching(sold, r.start, lambda lines: sw.with_item(lines, "brand", brands), **limits)


def order_switching_sku(spark, tables_dir, **limits):
    """SKU switching matrix with entropy and lift adjustments (detail table); published by category.

    ``limits`` are those of :func:`~shelfwise.operators.switching.eligible_order_switching`.
    """
    out = _order_switching(_run(spark, tables_dir), "sku", **limits)
    return publish(out, spark, "order_switching_sku", tables_dir, ["cid3"], out.columns)


# Separator of the category and value inside a sub-category scope key; a
# control character that category codes and attribute values do not hold.
SCOPE_SEP = "\u0001"


def subcategory_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Lines of SKUs in each sub-category, keyed by the sub-category instead of the category.

    A SKU with two values sits in both sub-categories, so its lines enter
    both scopes.
    """
    m = members.select(F.col("cid3").alias("_sub"), F.col("attr_value").alias("_value"), "sku_id")
    return (lines.join(m, "sku_id", "inner")
            .withColumn("cid3", F.concat_ws(SCOPE_SEP, "_sub", "_value")).drop("_sub", "_value"))


def subcategory_order_switching(spark, tables_dir, attr_name: str = SUBCATEGORY_ATTR, min_weeks: int = 1):
    """Adjusted next-basket SKU switching within each sub-category ``(cid3, value)``.

    Baskets, eligibility, concentration, lift and normalisation are all
    taken within the sub-category, as for a category scope; every
    sub-category of a run is one more key of the same plan.
    """
    r = _run(spark, tables_dir)
    members = cat.subcategory_members(r.table("sku_attributes"), r.table("skus"), r.end, attr_name)
    scoped = subcategory_lines(sw.with_item(_switch_lines(r)), members)
    out = sw.order_switching(scoped, r.start, min_sales=0.0, min_weeks=min_weeks)
    parts = F.split(F.col("cid3"), SCOPE_SEP, 2)
    return out.select(parts.getItem(0).alias("cid3"), parts.getItem(1).alias("value"),
                      *[c for c in out.columns if c not in ("cid3",)])


def order_switching_brand(spark, tables_dir, **limits):
    """The same between brands; published by category."""
    out = _order_switching(_run(spark, tables_dir), "brand", **limits)
    return publish(out, spark, "order_switching_brand", tables_dir, ["cid3"], out.columns)


# -------------------------------------------------------------------- views

def session_view_counts(spark, tables_dir):
    """Views per visit and SKU over the 91 days before the run date."""
    r = _run(spark, tables_dir)
    return cs.session_view_counts(r.table("page_views"), r.table("skus"), r.end, r.as_of)


def view_switching_sku(spark, tables_dir):
    """Co-view switching between SKUs per category; published by category with model 'log'."""
    r = _run(spark, tables_dir)
    counts = cs.session_view_counts(r.table("page_views"), r.table("skus"), r.end, r.as_of)
    out = cs.view_switching(counts, "sku_id").select(
        "cid3", F.col("src").alias("src_sku_id"), F.col("dst").alias("dst_sku_id"), "pair_count", "switching_prob")
    cols = ["cid3", "src_sku_id", "dst_sku_id", "pair_count", "switching_prob"]
    published = publish(out.withColumn("model", F.lit("log")), spark, "view_switching_sku", tables_dir,
                         ["model", "cid3"], cols + ["model"])
    return published.filter(F.col("model") == "log").select(*cols)


def view_switching_brand(spark, tables_dir):
    """Co-view switching between brands per category."""
    r = _run(spark, tables_dir)
    counts = cs.session_view_counts(r.table("page_views"), r.table("skus"), r.end, r.as_of)
    counts = cs.brand_view_counts(counts, cat.sku_brand_map(r.table("sku_attributes"), r.table("brands")))
    out = cs.view_switching(counts, "brand_id")
    return out.select("cid3", F.col("src").alias("src_brand_id"), F.col("dst").alias("dst_brand_id"),
                      "pair_count", "switching_prob")


def subcategory_view_switching(spark, tables_dir, attr_name: str = SUBCATEGORY_ATTR):
    """Co-view switching within sub-categories defined by one attribute value."""
    r = _run(spark, tables_dir)
    members = cat.subcategory_members(r.table("sku_attributes"), r.table("skus"), r.end, attr_name)
    return cs.subcategory_view_switching(r.table("page_views"), r.table("skus"), members, r.end, r.as_of)


def shop_view_switching(spark, tables_dir):
    """Listed shops viewed in the same visits; published under the run date."""
    r = _run(spark, tables_dir)
    out = cs.shop_switching(r.table("page_views"), r.table("shops"), r.as_of)
    cols = ["src_shop_id", "dst_shop_id", "src_shop_url", "dst_shop_url", "pair_count", "src_total", "switching_prob"]
    return _publish_dated(out, spark, "shop_view_switching", tables_dir, r.end, cols)


# -------------------------------------------------------------------- shops

def symmetric_matches(spark, tables_dir):
    """Cross-shop product matches in both directions, each once."""
    return vs.symmetric_matches(_run(spark, tables_dir).table("sku_matches"))


def latest_match_snapshot(spark, tables_dir, pinned=()):
    """The newest daily snapshot of product matches, plus pinned dates."""
    return vs.latest_match_snapshot(_run(spark, tables_dir).table("sku_matches"), pinned)


def catalogue_overlap(spark, tables_dir):
    """Share of each shop's matched SPUs matched at every other shop; published under the run date."""
    r = _run(spark, tables_dir)
    out = vs.catalogue_overlap(r.table("sku_matches"), r.table("shops"))
    cols = ["shop_id_1", "shop_id_2", "shop_url_1", "shop_url_2", "matched_spus", "total_spus", "overlap"]
    return _publish_dated(out, spark, "catalogue_overlap", tables_dir, r.end, cols)


def vendor_ranks(spark, tables_dir):
    """Listed shops ranked by 32-day sales in each category and brand."""
    r = _run(spark, tables_dir)
    return vs.vendor_ranks(r.table("shop_sales"), r.table("shops"), r.end).select(
        "mode", "group_id", "shop_id", "gmv", "gmv_rank")


def dominant_group(spark, tables_dir):
    """Each listed shop's best-selling category and brand, ties kept."""
    r = _run(spark, tables_dir)
    ranks = vs.vendor_ranks(r.table("shop_sales"), r.table("shops"), r.end)
    return vs.dominant_group(ranks).select("mode", "shop_id", "group_id", "gmv")


def volume_peers(spark, tables_dir, band: int = 10):
    """Shops ranked within ``band`` places in a shop's dominant groups; published under the run date."""
    r = _run(spark, tables_dir)
    out = vs.volume_peers(vs.vendor_ranks(r.table("shop_sales"), r.table("shops"), r.end), band)
    cols = ["shop_id", "shop_rank", "peer_id", "peer_rank", "group_id", "mode"]
    return _publish_dated(out, spark, "volume_peers", tables_dir, r.end, cols)


# --------------------------------------------------------------------- halo

def halo_lines(r: Run) -> DataFrame:
    return ha.halo_order_lines(r.table("order_lines"), r.table("skus"), r.start, r.end)


def halo_order_lines(spark, tables_dir):
    """First-party lines of the last year with current categories, one per line key."""
    return halo_lines(_run(spark, tables_dir))


def core_customers(spark, tables_dir, core_share: float = 0.8):
    """Customers making up the top share of cumulative cover spend."""
    return ha.core_customers(halo_lines(_run(spark, tables_dir)), core_share)


def approx_core_customers(spark, tables_dir, core_share: float = 0.8):
    """Core customers from bucket totals, exact except next to the threshold."""
    return ha.approx_core_customers(halo_lines(_run(spark, tables_dir)), core_share)


def halo_parts(halo_lines: DataFrame):
    """Lines, core users, affinity, segments and segment sales of a halo run.

    Lines without a category count towards a customer's spend only.

    Each is read by several later steps, so the multi-use ones are
    materialized once in the shared checkpoint folder.
    """
    lines = materialize(halo_lines)
    core = ha.core_customers(lines)
    lines = lines.filter(F.col("cid3").isNotNull())
    aff = materialize(ha.category_affinity(lines, core))
    seg = materialize(ha.customer_segments(aff))
    sales = materialize(ha.segment_sales(lines, seg))
    return lines, core, aff, seg, sales


def category_affinity(spark, tables_dir):
    """Core customers' spend, baskets and orders per SKU and their category share."""
    r = _run(spark, tables_dir)
    lines = halo_lines(r)
    return ha.category_affinity(lines, ha.core_customers(lines))


def customer_segments(spark, tables_dir):
    """Focus and primary segments of each category's core customers."""
    _, _, _, seg, _ = halo_parts(halo_lines(_run(spark, tables_dir)))
    return seg


def segment_sales(spark, tables_dir):
    """Sales, buyers and sales per buyer by SKU and segment."""
    _, _, _, _, sales = halo_parts(halo_lines(_run(spark, tables_dir)))
    return sales


def _loss(r: Run, sales: DataFrame) -> DataFrame:
    matrix = _order_switching(r, "sku").select("cid3", "src_item_id", "dst_item_id", "switching_prob")
    return ha.loss_probability(matrix, sales)


def loss_probability(spark, tables_dir):
    """Loss probability of each SKU sold: squared switching diagonal with a sales-weighted fallback."""
    r = _run(spark, tables_dir)
    _, _, _, _, sales = halo_parts(halo_lines(r))
    return _loss(r, sales)


def expected_loss(spark, tables_dir):
    """Expected cover spend lost per focus customer and SKU if the SKU goes."""
    r = _run(spark, tables_dir)
    _, _, aff, seg, sales = halo_parts(halo_lines(r))
    return ha.expected_loss(aff, seg, _loss(r, sales))


def _halo_factor(r: Run, fill_segments: bool = False) -> DataFrame:
    _, _, aff, seg, sales = halo_parts(halo_lines(r))
    losses = ha.expected_loss(aff, seg, _loss(r, sales))
    out = ha.halo_factor(losses, sales, fill_segments)
    names = cat.current_skus(r.table("skus"), r.end).select("sku_id", "cid1", "cid2")
    out = out.join(names, "sku_id", "left").withColumn(
        "cover_id", F.when(F.col("cid1").isin(*ha.GROUP_COVER_CID1), F.lit(ha.GROUP_COVER_ID)).otherwise(F.col("cid1")))
    return out.select("cover_id", "sku_id", "halo_factor", "alpha", "focus_buyers", "focus_sales", "focus_avg",
                      "primary_buyers", "primary_sales", "primary_avg", "other_buyers", "other_sales", "other_avg",
                      "total_sales", "cid1", "cid2", "cid3")


def halo_factor(spark, tables_dir, fill_segments: bool = False):
    """Halo factor per category and SKU with segment sales; published by category."""
    r = _run(spark, tables_dir)
    out = _halo_factor(r, fill_segments)
    return publish(out.withColumn("dt", F.lit(r.end)), spark, "halo_factor", tables_dir, ["dt", "cid3"],
                   out.columns)


def combined_halo(spark, tables_dir, components: DataFrame | None = None):
    """Loyalty halo with the four externally computed components (0 where a SKU has none); published by run date and category.

    ``components`` defaults to the rows of ``halo_components`` at the run's snapshot date.
    """
    r = _run(spark, tables_dir)
    if components is None:
        components = r.table("halo_components").filter(F.col("dt") == F.lit(r.end))
    out = ha.combine_halo(_halo_factor(r), components)
    return publish(out.withColumn("dt", F.lit(r.end)), spark, "combined_halo", tables_dir, ["dt", "cid3"], out.columns)


# ----------------------------------------------------------------- features

def canonical_brand_attributes(spark, tables_dir):
    """Attribute rows with competitor brands rewritten to standard names."""
    r = _run(spark, tables_dir)
    return fe.canonical_brands(r.table("sku_attributes"), r.table("brand_map"), r.end)


def _categories(r: Run) -> DataFrame:
    return fe.sku_category(r.table("skus"), r.table("candidates"), r.end)


def normalised_attribute_values(spark, tables_dir):
    """Raw attribute values with their normalised feature value."""
    return fe.normalised_attribute_values(_run(spark, tables_dir).table("sku_attributes"))


def dense_products(spark, tables_dir):
    """Per category, products with more than half of the category's attribute names."""
    r = _run(spark, tables_dir)
    return fe.dense_products(r.table("sku_attributes"), _categories(r))


def imputed_attributes(spark, tables_dir, max_missing: float = 0.25):
    """Per category, attribute values with gaps filled by the mode or a placeholder."""
    r = _run(spark, tables_dir)
    return fe.impute_attributes(r.table("sku_attributes"), _categories(r), max_missing)


def attribute_codes(spark, tables_dir):
    """Zero-based codes of normalised attribute values per category and name."""
    r = _run(spark, tables_dir)
    a = r.table("sku_attributes").filter(F.col("attr_value").isNotNull())
    v = a.join(_categories(r), "sku_id", "inner").select(
        "cid3", "attr_name", normalise_value(F.col("attr_value")).alias("value"))
    return fe.attribute_codes(v)


def realised_price(spark, tables_dir):
    """Average realised selling price per SKU with enough lines."""
    r = _run(spark, tables_dir)
    return fe.realised_price(r.table("order_lines"), r.start, r.end)


def price_features(spark, tables_dir):
    """One whole-number price per attribute SKU: realised for own, listed for competitors'."""
    r = _run(spark, tables_dir)
    own = fe.realised_price(r.table("order_lines"), r.start, r.end)
    return fe.attach_price(r.table("sku_attributes"), own, fe.competitor_prices(r.table("candidates")))


def standardised_price(spark, tables_dir):
    """Per category, the z-score of each SKU's whole-number realised price."""
    r = _run(spark, tables_dir)
    p = fe.realised_price(r.table("order_lines"), r.start, r.end).filter(F.col("mean_price").isNotNull())
    p = p.select("sku_id", F.col("mean_price").cast("long").alias("price"))
    p = p.join(cat.current_skus(r.table("skus"), r.end).select("sku_id", "cid3"), "sku_id", "inner")
    return fe.standardise_price(p).select("cid3", "sku_id", "price", "z")


# ------------------------------------------------------------------- profit

def observed_profit_rate(spark, tables_dir):
    """Per SKU the mean of row profit percentages in the ledger."""
    r = _run(spark, tables_dir)
    return pm.observed_profit_rate(r.table("profit_ledger"), r.start, r.end)


def observed_net_profit(spark, tables_dir):
    """Per SKU the mean net profit per ledger row."""
    r = _run(spark, tables_dir)
    return pm.observed_net_profit(r.table("profit_ledger"), r.start, r.end)


def training_rates(spark, tables_dir):
    """Ledger rows fit to train the profit-rate model, with their rate."""
    r = _run(spark, tables_dir)
    return pm.training_rates(r.table("profit_ledger"), r.start, r.end)


def trimmed_profit_rate(spark, tables_dir, trim_above: int = 5000):
    """Per SKU a trimmed-mean profit-rate label."""
    r = _run(spark, tables_dir)
    return pm.trimmed_profit_rate(pm.training_rates(r.table("profit_ledger"), r.start, r.end), trim_above)


def _products(r: Run) -> DataFrame:
    return r.table("sku_attributes").groupBy("sku_id").agg(F.max("web_id").alias("web_id"))


def training_split(spark, tables_dir, seed: int = 101):
    """Train, holdout or score role of every product, by a seeded hash of its id."""
    r = _run(spark, tables_dir)
    labelled = pm.observed_profit_rate(r.table("profit_ledger"), r.start, r.end)
    return pm.training_split(_products(r), labelled, seed)


def _feature_inputs(r: Run) -> pm.FeatureInputs:
    return pm.FeatureInputs(r.table("sku_attributes"), r.table("brand_map"), r.table("skus"),
                            r.table("candidates"), r.table("order_lines"), r.start, r.end)


def model_inputs(r: Run) -> DataFrame:
    """Features of every product that has enough attributes and a price."""
    return pm.model_features(_feature_inputs(r))[0]


def _model_sets(r: Run, labels: DataFrame, seed: int = 101, feats: DataFrame | None = None):
    feats = model_inputs(r) if feats is None else feats
    split = pm.training_split(_products(r), labels, seed)
    # Stored, as the fit and both errors on the holdout read it.
    lab = materialize(feats.select("sku_id", "features").join(labels.select("sku_id", "label"), "sku_id", "inner").join(
        split.select("sku_id", "role"), "sku_id", "inner"))
    return feats, lab.filter(F.col("role") == "train"), lab.filter(F.col("role") == "holdout")


def _rate_labels(r: Run) -> DataFrame:
    return pm.trimmed_profit_rate(pm.training_rates(r.table("profit_ledger"), r.start, r.end))


def _net_labels(r: Run) -> DataFrame:
    return pm.observed_net_profit(r.table("profit_ledger"), r.start, r.end).select(
        "sku_id", F.col("net_profit").alias("label"))


FOREST_REPORT = ("num_trees int, max_depth int, min_leaf int, trials int, holdout_mape double, mean_predictor_mape double")


def _report_forest(r: Run, job: str, forest: pm.Forest) -> None:
    p = forest.params
    add_report(r.spark, job, r.root, [{"num_trees": p["numTrees"], "max_depth": p["maxDepth"], "min_leaf": p["minInstancesPerNode"], "trials": len(forest.trials),
                                       "holdout_mape": forest.holdout_mape, "mean_predictor_mape": forest.baseline_mape}], FOREST_REPORT)


def _settings(r: Run, search: str) -> dict:
    """Forest settings that the last search over these tables found, else the standard ones."""
    last = read_report(r.spark, search, r.root, FOREST_REPORT).orderBy(F.desc("reported_at")).first()
    if last is None:
        return pm.STANDARD_SETTINGS
    return {"numTrees": last["num_trees"], "maxDepth": last["max_depth"], "minInstancesPerNode": last["min_leaf"]}


def _search(r: Run, job: str, labels: DataFrame, n_trials: int, seed: int) -> DataFrame:
    _, train, holdout = _model_sets(r, labels, seed)
    forest = pm.tune_forest(train, holdout, n_trials=n_trials, seed=seed)
    _report_forest(r, job, forest)
    setting = lambda t: (t["numTrees"], t["maxDepth"], t["minInstancesPerNode"])
    rows = [(*setting(t), t["holdout_mape"], setting(t) == setting(forest.params), forest.baseline_mape) for t in forest.trials]
    return r.spark.createDataFrame(rows, "num_trees int, max_depth int, min_leaf int, holdout_mape double, "
                                         "chosen boolean, mean_predictor_mape double")


def tune_profit_forest(spark, tables_dir, n_trials: int = 100, seed: int = 101):
    """Seeded search of forest settings for the profit rate; one row per trial.

    Later runs of :func:`profit_rate_prediction` use what it found.
    """
    r = _run(spark, tables_dir)
    return _search(r, "tune_profit_forest", _rate_labels(r), n_trials, seed)


def tune_net_profit_forest(spark, tables_dir, n_trials: int = 50, seed: int = 101):
    """The same for net profit (zero labels skipped in the error) and :func:`net_profit_prediction`."""
    r = _run(spark, tables_dir)
    return _search(r, "tune_net_profit_forest", _net_labels(r), n_trials, seed)


def _prediction(r: Run, job: str, search: str, labels: DataFrame, observed: DataFrame, value_col: str, seed: int,
                feats: DataFrame | None = None) -> DataFrame:
    feats, train, holdout = _model_sets(r, labels, seed, feats)
    forest = pm.measured_forest(train, holdout, _settings(r, search), seed=seed)
    _report_forest(r, job, forest)
    universe = pm.candidate_universe(r.table("candidates"), r.end)
    return pm.predict_with_observed(universe, observed, value_col, feats, forest.model)


def predicted_profit_rates(r: Run, seed: int = 101, feats: DataFrame | None = None) -> DataFrame:
    """``sku_id``, ``web_id``, ``cid3``, ``profit_rate`` and ``source`` per candidate: observed, else predicted by a forest."""
    observed = pm.observed_profit_rate(r.table("profit_ledger"), r.start, r.end)
    return _prediction(r, "profit_rate_prediction", "tune_profit_forest", _rate_labels(r), observed, "profit_rate", seed, feats)


def profit_rate_prediction(spark, tables_dir, seed: int = 101):
    """Observed or forest-predicted profit rate per candidate; published by category.

    The forest's holdout error goes to the job's report table.
    """
    return publish(predicted_profit_rates(_run(spark, tables_dir), seed), spark, "profit_rate_prediction", tables_dir, ["cid3"],
                   ["sku_id", "web_id", "profit_rate", "source"])


def net_profit_prediction(spark, tables_dir, seed: int = 101):
    """Observed or forest-predicted mean net profit per candidate; the holdout error goes to the report table."""
    r = _run(spark, tables_dir)
    observed = pm.observed_net_profit(r.table("profit_ledger"), r.start, r.end)
    out = _prediction(r, "net_profit_prediction", "tune_net_profit_forest", _net_labels(r), observed, "net_profit", seed)
    return out.select("sku_id", "web_id", "net_profit", "source")


# ---------------------------------------------------------------- selection

def candidate_universe(spark, tables_dir):
    """Current candidate products: active own listings and all competitor products."""
    r = _run(spark, tables_dir)
    return pm.candidate_universe(r.table("candidates"), r.end)


def candidate_profit_rates(spark, tables_dir):
    """Profit rate per candidate, gaps filled with its channel's mean observed rate."""
    r = _run(spark, tables_dir)
    universe = pm.candidate_universe(r.table("candidates"), r.end)
    return ut.candidate_profit_rates(universe, pm.observed_profit_rate(r.table("profit_ledger"), r.start, r.end))


def sku_sales_summary(spark, tables_dir):
    """Average and total net sales, first sale day and a run-rate forecast per SKU."""
    r = _run(spark, tables_dir)
    return ut.sku_sales_summary(r.table("order_lines"), r.start, r.end)


def _observed_diagonal(r: Run) -> DataFrame:
    m = _order_switching(r, "sku")
    return m.filter(F.col("src_item_id") == F.col("dst_item_id")).select(
        "cid3", F.col("src_item_id").alias("sku_id"), F.col("switching_prob").alias("diagonal"))


def _switching_prediction(r: Run, seed: int = 101, feats: DataFrame | None = None) -> DataFrame:
    feats = model_inputs(r) if feats is None else feats
    diag = materialize(_observed_diagonal(r))  # read by the training passes, the anti join and the output
    known = materialize(feats.select("sku_id", "features").join(diag.select("sku_id", F.col("diagonal").alias("label")), "sku_id", "inner"))
    held = unit_hash(F.col("sku_id"), seed) >= 0.7
    forest = pm.measured_forest(known.filter(~held), known.filter(held), pm.STANDARD_SETTINGS, seed=seed)
    _report_forest(r, "switching_prediction", forest)
    need = feats.join(diag.select("sku_id"), "sku_id", "left_anti")
    pred = forest.model.transform(need).select("cid3", "sku_id", F.col("prediction").alias("diagonal"),
                                               F.lit("predicted").alias("source"))
    return diag.withColumn("source", F.lit("observed")).unionByName(pred)


def switching_prediction(spark, tables_dir, seed: int = 101):
    """Observed switching diagonal per SKU, and a forest prediction for SKUs without one.

    The forest learns from 70% of the observed ones; its error on the rest
    goes to the job's report table.
    """
    return _switching_prediction(_run(spark, tables_dir), seed)


def selection_parts(r: Run, seed: int = 101) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Candidates, their switching diagonals and their observed or predicted profit rates."""
    universe, feats = pm.candidate_universe(r.table("candidates"), r.end), model_inputs(r)
    return universe, materialize(_switching_prediction(r, seed, feats)), predicted_profit_rates(r, seed, feats)


def selection_table(spark, tables_dir, seed: int = 101):
    """One row per candidate and category with sales, attributes, switching, profit rate and margins.

    Profit rates are observed, else predicted, else the channel's mean.
    """
    r = _run(spark, tables_dir)
    universe, diagonals, rates = selection_parts(r, seed)
    summary = ut.sku_sales_summary(r.table("order_lines"), r.start, r.end)
    values = ut.latest_attributes(r.table("sku_attributes").join(universe.select("sku_id"), "sku_id", "left_semi"))
    observed = diagonals.filter(F.col("source") == "observed")
    predicted = diagonals.filter(F.col("source") == "predicted")
    return ut.selection_table(universe, summary, values, observed, predicted, ut.candidate_profit_rates(universe, rates), r.start)


# ---------------------------------------------------------------- streaming

def streaming_daily_sku_sales(spark, tables_dir, late_days: int = 7):
    """Daily per-SKU sales kept current from the order-line stream (lines up to a week late).

    Progress lives in a checkpoint in the job's shared folder; a rerun only
    processes files that arrived since and returns the same table.
    """
    base = job_folder(spark, "streaming_daily_sku_sales", tables_dir)
    return st.run_daily_sku_sales(spark, table_path(tables_dir, "order_lines"), SCHEMAS["order_lines"],
                                  f"{base}/days", f"{base}/days-progress", late_days)


def streaming_view_pair_counts(spark, tables_dir):
    """Co-view pair counts per category kept current from the page-view stream, however late a view arrives."""
    r = _run(spark, tables_dir)
    base = job_folder(spark, "streaming_view_pair_counts", tables_dir)
    return st.run_view_pair_counts(spark, table_path(tables_dir, "page_views"), SCHEMAS["page_views"],
                                   r.table("skus"), r.end, f"{base}/days", f"{base}/days-progress")
