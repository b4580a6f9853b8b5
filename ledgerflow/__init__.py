"""ledgerflow: banking transaction analytics on Spark.

Incremental ingestion of operational tables and producer feeds, conformance and
quarantine, PII masking, fraud and risk dashboard queries in batch and streaming,
a distributed random-forest fraud model, point-in-time audit queries and seeded
table synthesis.  Every job is a DataFrame plan; only scalars reach the driver.
"""

__version__ = "0.1.0"
