"""Runnable jobs: one function per query, taking a session and the folder of raw exports.

Each function reads the exports it needs (``receipts``, ``users``, ``brands``, ``brand_parents``,
Parquet files named after the table) with declared schemas, builds the model relations it depends
on and returns the result as a lazy DataFrame. Jobs whose purpose is to produce a table write it
under the session's warehouse folder (or the folder given) and return the table as read back.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import brand_names, business, consistent, dependencies, hierarchy, jobs, mismatches, model, products, purchases, quality, repair, text
from tillroll.sources import DocumentExports, Exports, job_folder, stage, warehouse_root, write_table
from tillroll.streaming import receipts as streaming


# Item columns read by the spend, quantity and points aggregations.
AGGREGATION_ITEMS = ("ITEM_BARCODE", "PURCH_QTY", "ITEM_FINAL_PRICE", "ITEM_PTS_EARN_QTY")


class Model:
    """The model relations over one folder of raw exports, built lazily and shared by jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = Exports(spark, root)

    @cached_property
    def lines(self) -> DataFrame:
        return model.receipt_lines(self.raw.receipts)

    @cached_property
    def users(self) -> DataFrame:
        return model.users(self.raw.users)

    @cached_property
    def user_records(self) -> DataFrame:
        """Typed user records before de-duplication: the same ids as ``users``, and a scan that
        reads only the columns a job uses (sets of ids, roles)."""
        return model.typed_users(self.raw.users)

    @cached_property
    def brands(self) -> DataFrame:
        return model.brands(self.raw.brands)

    @cached_property
    def summary(self) -> DataFrame:
        return model.receipt_summary(self.raw.receipts)

    def lines_with(self, *item_columns: str) -> DataFrame:
        """Typed lines with only the named item columns parsed (all header columns kept)."""
        return model.receipt_lines(self.raw.receipts, item_columns=item_columns)

    @cached_property
    def enriched(self) -> DataFrame:
        """Lines joined to their brands, without the line key, parsing only the item fields the
        aggregations use."""
        return model.enrich_lines(self.lines_with(*AGGREGATION_ITEMS), self.brands)

    @cached_property
    def latest(self) -> DataFrame:
        return model.latest_versions(self.raw.receipts)

    def latest_with(self, *columns: str) -> DataFrame:
        """Current receipt versions carrying only the named header columns (no item count), so the
        scan skips the item-list text."""
        return model.latest_versions(self.raw.receipts, columns=columns, item_count=False)

    @cached_property
    def one_user(self) -> DataFrame:
        return repair.users_one_per_id(self.raw.users)


def output_root(spark: SparkSession, root: str) -> str:
    """Where jobs over ``root`` write their tables: a folder of the warehouse keyed by the input."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/tillroll/{digest}"


# --- model ------------------------------------------------------------------------------------

def ingest_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipt lines, written as the receipt lines table."""
    return write_table(Model(spark, root).lines, f"{output_root(spark, root)}/receipt_lines")


def ingest_receipt_lines_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    return model.receipt_lines(Exports(spark, root).receipts, keep_empty=True)


def ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return write_table(Model(spark, root).users, f"{output_root(spark, root)}/users")


def ingest_brands(spark: SparkSession, root: str) -> DataFrame:
    return write_table(Model(spark, root).brands, f"{output_root(spark, root)}/brands")


def receipt_summary(spark: SparkSession, root: str) -> DataFrame:
    return write_table(Model(spark, root).summary, f"{output_root(spark, root)}/receipt_summary")


def receipt_summary_all(spark: SparkSession, root: str) -> DataFrame:
    return model.receipt_summary(Exports(spark, root).receipts, keep_empty=True)


def receipt_detail(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return write_table(model.receipt_detail(m.lines, m.brands), f"{output_root(spark, root)}/receipt_detail")


def receipt_model_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.receipt_model_load(spark, root, f"{output_root(spark, root)}/model")


def document_model_load(spark: SparkSession, root: str) -> DataFrame:
    """The model tables from a folder of document exports (``receipts.json.gz``, ``users.json``, ``brands.json``)."""
    return jobs.document_model_load(DocumentExports(spark, root), f"{output_root(spark, root)}/model_from_documents")


def consistent_model_load(spark: SparkSession, root: str) -> DataFrame:
    return consistent.consistent_model_load(Exports(spark, root), f"{output_root(spark, root)}/consistent_model")


def receipt_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.merge_latest_versions(spark, Exports(spark, root).receipts, f"{output_root(spark, root)}/receipts_current")


def receipt_lines_merge(spark: SparkSession, root: str) -> DataFrame:
    return jobs.receipt_lines_merge(spark, Exports(spark, root).receipts, f"{output_root(spark, root)}/receipt_line_versions")


def quarantine_bad_receipt_values(spark: SparkSession, root: str) -> DataFrame:
    found = jobs.bad_receipt_values(Exports(spark, root).receipts)
    return write_table(found, f"{output_root(spark, root)}/receipt_value_quarantine")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per barcode seen on receipts, written as the products table."""
    m = Model(spark, root)
    lines = stage(model.current_lines(m.raw.receipts, products.LINE_ITEMS, products.LINE_HEADER), f"catalog-lines:{root}")
    return write_table(products.product_catalog(lines, m.brands), f"{output_root(spark, root)}/products")


def missing_barcode_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes found for lines without one, written as a table."""
    m = Model(spark, root)
    lines = stage(model.current_lines(m.raw.receipts, products.RECOVERY_ITEMS, header_columns=()), f"recovery-lines:{root}")
    return write_table(products.missing_barcode_recovery(lines, m.brands), f"{output_root(spark, root)}/found_barcodes")


# --- business -------------------------------------------------------------------------------

def top_brands_by_month(spark: SparkSession, root: str) -> DataFrame:
    return business.top_brands_by_month(Model(spark, root).enriched)


def avg_spend_by_status(spark: SparkSession, root: str) -> DataFrame:
    return business.avg_spend_by_status(Model(spark, root).summary)


def items_by_status(spark: SparkSession, root: str) -> DataFrame:
    return business.items_by_status(Model(spark, root).summary)


def new_user_brand_spend(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.new_user_brand_spend(m.enriched, m.users)


def new_user_brand_transactions(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.new_user_brand_transactions(m.enriched, m.user_records)


def top_brands_latest_month(spark: SparkSession, root: str) -> DataFrame:
    return business.top_brands_latest_month(Model(spark, root).enriched)


def brand_rank_change(spark: SparkSession, root: str) -> DataFrame:
    return business.brand_rank_change(Model(spark, root).enriched)


def brand_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return business.brand_monthly_metrics(Model(spark, root).enriched)


def brand_repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    lines = model.current_lines(m.raw.receipts, ["ITEM_BARCODE"])
    return business.brand_repeat_purchase(lines, repair.resolve_ambiguous_barcodes(m.brands))


def brand_pairs_bought_together(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    lines = model.current_lines(m.raw.receipts, ["ITEM_BARCODE"])
    return business.brand_pairs_bought_together(lines, repair.resolve_ambiguous_barcodes(m.brands))


def brand_reach_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of each brand over every span of months, from the stored monthly sketches."""
    m = Model(spark, root)
    lines = model.current_lines(m.raw.receipts, ["ITEM_BARCODE"], ["USER_ID", "SCAN_UTC_TMS"])
    months = purchases.brand_month_buyers(lines, repair.resolve_ambiguous_barcodes(m.brands))
    return purchases.brand_reach_by_period(write_table(months, f"{output_root(spark, root)}/brand_month_buyers"))


def rescanned_purchases(spark: SparkSession, root: str) -> DataFrame:
    raw = Exports(spark, root).receipts
    return purchases.rescanned_purchases(model.current_lines(raw, purchases.PURCHASE_ITEMS, purchases.PURCHASE_HEADER))


def points_reconciliation_by_partner(spark: SparkSession, root: str) -> DataFrame:
    columns = ["PTS_PAYER_ID", "REWARD_PROD_PARTNER_ID", "ITEM_PTS_EARN_QTY"]
    return business.points_reconciliation_by_partner(model.current_lines(Model(spark, root).raw.receipts, columns))


def status_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return business.status_monthly_summary(
        Model(spark, root).latest_with("SCAN_UTC_TMS", "RECEIPT_STATUS", "TTL_SPENT_AMT", "TTL_PURCH_ITEM_QTY")
    )


def category_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return business.category_spend_by_month(Model(spark, root).enriched)


def cpg_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.cpg_spend_by_month(m.lines_with(*AGGREGATION_ITEMS), m.brands)


def top_brand_spend_share(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.top_brand_spend_share(m.lines_with(*AGGREGATION_ITEMS), m.brands)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.user_activity_summary(m.latest_with("USER_ID", "SCAN_UTC_TMS", "TTL_SPENT_AMT"), m.user_records)


def state_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.state_spend_summary(m.latest_with("USER_ID", "TTL_SPENT_AMT"), m.one_user)


def signup_cohort_spend(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return business.signup_cohort_spend(m.latest_with("USER_ID", "SCAN_UTC_TMS", "TTL_SPENT_AMT"), m.one_user)


def review_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return business.review_reason_counts(Model(spark, root).lines_with("FETCH_REVIEW_NEED_IND", "FETCH_REVIEW_NEED_RSN"))


def bonus_points_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return business.bonus_points_by_reason(
        Model(spark, root).latest_with("TTL_BONUS_PTS_EARN_RSN", "TTL_BONUS_PTS_EARN_QTY", "USER_ID")
    )


def approx_distinct_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return business.approx_distinct_users_by_month(Exports(spark, root).receipts)


def approx_spend_quantiles_by_status(spark: SparkSession, root: str) -> DataFrame:
    return business.approx_spend_quantiles_by_status(Model(spark, root).latest_with("RECEIPT_STATUS", "TTL_SPENT_AMT"))


def finish_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return business.finish_latency_quantiles(Model(spark, root).latest_with("SCAN_UTC_TMS", "FINISH_UTC_TMS"))


# --- quality --------------------------------------------------------------------------------

def category_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_code_pairs(Model(spark, root).brands)


def user_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.user_key_coverage(m.summary, m.user_records)


def reconcile_receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.reconcile_receipt_totals(m.summary, m.enriched)


def reconcile_receipt_totals_null_safe(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.reconcile_receipt_totals(m.summary, m.enriched, null_safe=True)


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.reconcile_summary(m.summary, m.enriched)


def totals_mismatch_causes(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    lines = model.receipt_lines(m.raw.receipts, item_columns=mismatches.LINE_ITEMS, header_columns=())
    current = model.current_lines(m.raw.receipts, mismatches.LINE_ITEMS, header_columns=())
    return mismatches.totals_mismatch_causes(m.summary, lines, current, m.brands)


def receipt_lookup(spark: SparkSession, root: str, receipt_id: str | None = None) -> DataFrame:
    """Lines of one receipt; without an id, the receipt with the most raw rows is looked up."""
    raw = Exports(spark, root).receipts
    if receipt_id is None:
        receipt_id = jobs.most_repeated_receipt_id(raw)
    return jobs.receipt_lookup(raw, receipt_id)


def duplicate_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_user_ids(Model(spark, root).users)


def user_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.user_duplicate_conflicts(Model(spark, root).users)


def test_brands(spark: SparkSession, root: str) -> DataFrame:
    return quality.test_brands(Model(spark, root).brands)


def test_brand_lines(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.test_brand_lines(m.lines, m.brands)


def ambiguous_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return quality.ambiguous_barcodes(Model(spark, root).brands)


def ambiguous_barcode_lines(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.ambiguous_barcode_lines(m.lines, m.brands)


def blank_brand_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.blank_brand_codes(Model(spark, root).brands)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.missing_profile(m.users, m.brands, m.lines)


def barcode_match_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.barcode_match_rate_by_month(m.lines_with("ITEM_BARCODE"), m.brands)


def orphan_user_ids(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.orphan_user_ids(m.summary, m.user_records)


def orphan_barcodes(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.orphan_barcodes(m.lines_with("ITEM_BARCODE"), m.brands)


def redundant_column_pairs(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.redundant_column_pairs(m.brands, m.lines_with("ITEM_DISCNT_PRICE", "ITEM_PRICE", "PRICE_AFTER_COUPON", "ITEM_NBR_TXT", "ITEM_BARCODE"))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns that determine others: any sets in users and brands, single columns in the receipt lines."""
    m = Model(spark, root)
    found = dependencies.column_dependencies(m.users, "USERS").union(dependencies.column_dependencies(m.brands, "BRANDS"))
    lines = model.current_lines(m.raw.receipts)
    return found.union(dependencies.column_dependencies(lines, "RECEIPT_LINES", max_columns=1))


def column_inclusions(spark: SparkSession, root: str) -> DataFrame:
    """Which text columns of the model hold values of which others; flags share their values by nature."""
    m = Model(spark, root)
    tables = {"USERS": m.users, "BRANDS": m.brands, "RECEIPT_LINES": m.lines}
    return dependencies.column_inclusions({t: df.drop(*[c for c in df.columns if c.endswith("_IND")]) for t, df in tables.items()})


def brand_code_similarity(spark: SparkSession, root: str) -> DataFrame:
    return quality.brand_code_similarity(Model(spark, root).brands)


def placeholder_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return quality.placeholder_descriptions(Model(spark, root).lines_with("ITEM_DESC"))


def receipts_without_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.receipts_without_items(Exports(spark, root).receipts)


def staff_receipts(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return quality.staff_receipts(m.summary, m.user_records)


def duplicate_receipt_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_receipt_ids(Exports(spark, root).receipts)


def receipt_version_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.receipt_version_changes(Exports(spark, root).receipts)


def date_order_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_order_violations(Exports(spark, root).receipts)


def login_before_signup(spark: SparkSession, root: str) -> DataFrame:
    return quality.login_before_signup(Model(spark, root).users)


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    # Ten checks read the lines; parse the receipts once into a staged table they all share.
    m.lines = stage(m.lines, f"scorecard-lines:{root}")
    m.enriched = model.enrich_lines(m.lines, m.brands)
    card = jobs.data_quality_scorecard(spark, m)
    return write_table(card, f"{output_root(spark, root)}/data_quality_scorecard")


# --- repairs --------------------------------------------------------------------------------

def users_one_per_id(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).one_user


def default_flags(spark: SparkSession, root: str) -> DataFrame:
    return repair.default_flags(Model(spark, root).lines)


def fallback_last_login(spark: SparkSession, root: str) -> DataFrame:
    return repair.fallback_last_login(Model(spark, root).users)


def resolve_ambiguous_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return repair.resolve_ambiguous_barcodes(Model(spark, root).brands)


def exclude_non_production(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return repair.exclude_non_production(m.lines, m.brands, m.user_records)


def backfill_category_codes(spark: SparkSession, root: str) -> DataFrame:
    return repair.backfill_category_codes(Model(spark, root).brands)


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return repair.clean_descriptions(Model(spark, root).lines_with("ITEM_DESC"))


def clean_receipt_detail(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    detail = repair.clean_receipt_detail(m.lines, m.brands, m.user_records)
    return write_table(detail, f"{output_root(spark, root)}/clean_receipt_detail")


# --- brands and text ------------------------------------------------------------------------

def brand_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.brand_hierarchy_roots(Exports(spark, root).brand_parents)


def brand_family_rollup(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return hierarchy.brand_family_rollup(m.enriched, m.raw.brand_parents)


def brand_root_spend(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return hierarchy.brand_root_spend(m.enriched, m.raw.brand_parents)


def brand_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return brand_names.brand_name_clusters(Model(spark, root).brands)


def brand_from_description(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return text.brand_from_description(m.lines_with("ITEM_BARCODE", "ITEM_DESC"), m.brands)


def brand_classifier_from_description(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    result = text.train_brand_classifier(
        m.lines_with("ITEM_BARCODE", "ITEM_DESC"), m.brands, model_path=f"{output_root(spark, root)}/brand_classifier"
    )
    return result.predictions


# --- streaming ------------------------------------------------------------------------------

def receipt_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the receipt files of ``root`` into the lines table; re-running resumes.

    The progress is kept beside the table, so that neither is ever there without the other.
    """
    folder = f"{output_root(spark, root)}/receipt_stream"
    return streaming.ingest_receipt_lines(spark, root, f"{folder}/lines", f"{folder}/progress")


def receipt_status_stream(spark: SparkSession, root: str) -> DataFrame:
    state = job_folder(spark, "receipt_status_stream-v2", root)
    return streaming.track_receipt_status(spark, root, f"{output_root(spark, root)}/receipt_status", f"{state}/checkpoint")


def scan_day_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    # The state layout is versioned in the folder name, so a changed layout never reads old state.
    state = job_folder(spark, "scan_day_totals_stream-v3", root)
    return streaming.track_scan_day_totals(spark, root, f"{output_root(spark, root)}/receipts_by_day", f"{state}/checkpoint")


def shopping_trips_stream(spark: SparkSession, root: str) -> DataFrame:
    state = job_folder(spark, "shopping_trips_stream", root)
    return streaming.track_shopping_trips(spark, root, f"{output_root(spark, root)}/receipts_by_user", f"{state}/checkpoint")


# --- SQL access -----------------------------------------------------------------------------

VIEW_NAMES = {
    "lines": "RECEIPTS",
    "users": "USERS",
    "brands": "BRAND",
    "summary": "RECEIPTS_SUMMARY",
    "detail": "RECEIPTS_DTL",
}


def register_model_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Publishes the model over ``root`` as session temporary views for SQL users.

    ``RECEIPTS`` (typed lines), ``USERS``, ``BRAND``, ``RECEIPTS_SUMMARY`` and ``RECEIPTS_DTL``
    (detail with line keys) are lazy views: every query over them is planned by Spark from the raw
    exports, with the same filters and column pruning as the DataFrame jobs. Existing views of
    those names are replaced.
    """
    m = Model(spark, root)
    frames = {
        "RECEIPTS": m.lines,
        "USERS": m.users,
        "BRAND": m.brands,
        "RECEIPTS_SUMMARY": m.summary,
        "RECEIPTS_DTL": model.receipt_detail(m.lines, m.brands),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames
