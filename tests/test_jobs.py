"""Table-producing jobs: the scorecard agrees with the checks, reruns replace rather than append."""

from tillroll import catalog


def test_scorecard_counts_each_check(spark, data_dir):
    root = f"{data_dir}/odd"
    card = {r.CHECK_NAME: r.ISSUE_CNT for r in catalog.data_quality_scorecard(spark, root).collect()}
    coverage = catalog.user_key_coverage(spark, root).first()
    expected = {
        "MISSING_USERS": coverage.user_cnt - coverage.user_mtch_cnt,
        "TOTAL_MISMATCH": catalog.reconcile_receipt_totals(spark, root).count(),
        "DUPLICATE_USERS": catalog.duplicate_user_ids(spark, root).count(),
        "TEST_BRANDS": catalog.test_brands(spark, root).count(),
        "TEST_BRAND_LINES": catalog.test_brand_lines(spark, root).count(),
        "AMBIGUOUS_BARCODES": catalog.ambiguous_barcodes(spark, root).count(),
        "BLANK_BRAND_CODES": catalog.blank_brand_codes(spark, root).count(),
        "PLACEHOLDER_LINES": catalog.placeholder_descriptions(spark, root).first().LINE_CNT,
        "ORPHAN_BARCODES": catalog.orphan_barcodes(spark, root).count(),
        "RECEIPTS_WITHOUT_ITEMS": catalog.receipts_without_items(spark, root).count(),
    }
    assert card == expected


def test_model_load_rerun_replaces_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(tuple(r) for r in catalog.receipt_model_load(spark, root).collect())
    second = sorted(tuple(r) for r in catalog.receipt_model_load(spark, root).collect())
    assert first == second
    assert {name for name, _ in first} == {"RECEIPT_LINES", "USERS", "BRANDS", "RECEIPT_SUMMARY", "RECEIPT_DETAIL"}


def test_lines_merge_is_stable_on_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = catalog.receipt_lines_merge(spark, root).count()
    assert catalog.receipt_lines_merge(spark, root).count() == first
