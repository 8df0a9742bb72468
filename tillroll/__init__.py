"""tillroll: purchase-receipt analytics on Spark.

Turns raw exports of a receipts rewards app (receipts with item lists, users, brands, brand parent
links) into a typed relational model, answers business questions over it and audits and repairs
its data quality. Every job is a Spark DataFrame plan built from built-in functions, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
