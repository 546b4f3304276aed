"""feedwright: customer, address and transaction feed processing on Spark.

The library turns raw card-issuer feeds into an enriched transaction table,
loads it into a versioned column-family ("keyed") table where the newest
written cell wins, and reports running spend by city and month.  Every job is
a Spark DataFrame plan; the caller owns the SparkSession.

Subpackages
-----------
sources    reading feeds (Parquet, delimited text, raw delivered lines) and
           writing Parquet folders safely
functions  column expressions: strict parsers, month extraction, key encoding
operators  reusable DataFrame operators: key filters, enrichment joins,
           skew-safe running sums, the keyed table, graph
           components, sketches
plans      the jobs themselves: reports, data-quality checks, customer
           history, incremental loads, the end-to-end ETL
streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["schemas", "session"]
