"""Queries whose answers are approximate or learned, checked against exact computations."""

import math

import pytest
from pyspark.sql import functions as F

from tillroll import catalog
from tillroll.functions import columns as C
from tillroll.plans import model


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_users_within_five_percent(spark, root):
    got = {r.MNTH_DT: (r.APPROX_USER_CNT, r.RECEIPT_ROWS) for r in catalog.approx_distinct_users_by_month(spark, root).collect()}
    raw = catalog.Exports(spark, root).receipts
    exact = raw.select(C.utc_month(C.epoch_millis("dateScanned")).alias("m"), C.upper_text("userId").alias("u")).groupBy("m").agg(
        F.count_distinct("u").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        approx, rows = got[r.m]
        assert rows == r.rows
        assert abs(approx - r.n) <= 0.05 * r.n


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0) + 1e-9


def test_spend_quantiles_rank_within_one_percent(spark, root):
    latest = catalog.Model(spark, root).latest
    groups = {}
    for r in latest.where("RECEIPT_STATUS IS NOT NULL AND TTL_SPENT_AMT IS NOT NULL").select("RECEIPT_STATUS", "TTL_SPENT_AMT").collect():
        groups.setdefault(r[0], []).append(float(r[1]))
    for r in catalog.approx_spend_quantiles_by_status(spark, root).collect():
        assert r.N == len(groups[r.RECEIPT_STATUS])
        assert _rank_ok(groups[r.RECEIPT_STATUS], r.P50_SPENT, 0.5)
        assert _rank_ok(groups[r.RECEIPT_STATUS], r.P90_SPENT, 0.9)


def test_finish_latency_quantiles(spark, root):
    latest = catalog.Model(spark, root).latest.where("SCAN_UTC_TMS IS NOT NULL AND FINISH_UTC_TMS IS NOT NULL")
    hours = (F.unix_micros("FINISH_UTC_TMS") - F.unix_micros("SCAN_UTC_TMS")) / F.lit(3_600_000_000.0)
    groups = {}
    for r in latest.select(C.utc_month("SCAN_UTC_TMS").alias("m"), hours.alias("h")).collect():
        groups.setdefault(r.m, []).append(r.h)
    for r in catalog.finish_latency_quantiles(spark, root).collect():
        assert r.N == len(groups[r.MNTH_DT])
        assert _rank_ok(groups[r.MNTH_DT], r.P50_HOURS, 0.5)
        assert _rank_ok(groups[r.MNTH_DT], r.P95_HOURS, 0.95)


def _words(s):
    import regex

    return [w for w in regex.split(r"[^\p{L}\p{N}]+", s.upper()) if w]


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_brand_code_similarity_matches_brute_force(spark, data_dir):
    from tillroll.plans import quality

    b = model.brands(catalog.Exports(spark, f"{data_dir}/odd").brands)
    for r in quality.brand_code_similarity(b).collect():
        code, name = r.BRAND_CD, r.BRAND_NM
        dist = None if code is None or name is None else _levenshtein(code, name)
        assert r.EDIT_DIST == dist
        if code is None or code.strip(" ") == "":
            want = "MISSING"
        elif code == name:
            want = "EQUAL"
        elif dist is not None and dist <= 2:
            want = "CLOSE"
        else:
            want = "DIFFERENT"
        assert r.CODE_CLASS == want
