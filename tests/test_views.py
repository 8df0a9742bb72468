"""The model as SQL views answers questions written in plain Spark SQL."""

from tests.compare import rows_of
from tillroll import catalog


def test_views_answer_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog.register_model_views(spark, root)
    by_sql = spark.sql(
        """
        SELECT RECEIPT_STATUS, CAST(avg(TTL_SPENT_AMT) AS DECIMAL(22,6)) AS AVG_SPEND
        FROM RECEIPTS_SUMMARY WHERE RECEIPT_STATUS IN ('FINISHED', 'REJECTED')
        GROUP BY RECEIPT_STATUS
        """
    )
    assert rows_of(by_sql.collect()) == rows_of(catalog.avg_spend_by_status(spark, root).collect())
    keys = spark.sql("SELECT count(*) AS n, count(DISTINCT RECEIPT_DTL_ID) AS k FROM RECEIPTS_DTL").first()
    assert keys.n == keys.k == spark.table("RECEIPTS_DTL").count()
