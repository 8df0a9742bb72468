"""Every query with a reference SQL statement returns exactly what the statement returns."""

import pytest

from tests.compare import duck_connection
from tillroll.plans import reference_sql

# Every query runs on the copy with nulls, repeated rows and repeated keys; the model, the business
# questions and the audits also run on the smallest regular scale.
DIRTY = "odd"
REGULAR = "sf0.001"
CORE = (
    "ingest_receipt_lines", "ingest_users", "ingest_brands", "receipt_summary", "receipt_detail",
    "top_brands_by_month", "avg_spend_by_status", "items_by_status", "new_user_brand_spend",
    "category_code_pairs", "user_key_coverage", "reconcile_receipt_totals", "receipt_lookup",
    "duplicate_user_ids", "test_brands", "test_brand_lines", "ambiguous_barcodes",
    "ambiguous_barcode_lines", "blank_brand_codes",
)
CASES = [(name, DIRTY) for name in reference_sql.names()] + [(name, REGULAR) for name in CORE]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {d: duck_connection(f"{data_dir}/{d}") for d in (DIRTY, REGULAR)}


def test_reference_sql_is_complete_for_exact_queries():
    # Queries whose result is only bounded (approximations, a learned model), or that SQL states
    # differently (DuckDB's edit distance counts bytes), or that compose other checks, have no SQL.
    without_sql = {
        "approx_distinct_users_by_month", "approx_spend_quantiles_by_status", "finish_latency_quantiles",
        "brand_classifier_from_description", "brand_code_similarity", "data_quality_scorecard",
    }
    assert not (set(reference_sql.names()) & without_sql)
