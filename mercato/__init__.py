"""mercato: sales and marketing analytics on Apache Spark.

The package turns the raw (bronze) tables of a retail warehouse into cleaned
(silver) tables, attributes sales to the promotions and campaigns that ran in
their region on their date, and produces the sales, promotion, campaign and
dashboard reports, the customer feature tables, exploratory statistics,
customer segmentation and the promotion-response models built on them.

Layout:

- ``functions``: column expressions shared by many reports (rounding, bands, shares).
- ``operators``: reusable DataFrame operators (dedupe, interval join, quantiles, ...).
- ``sources``: readers for bronze tables and landing files, table publishing.
- ``plans``: the reports themselves, as functions from DataFrames to DataFrames.
- ``streaming``: incremental ingestion of landing transaction files.
- ``jobs``: one function per runnable job, taking ``(spark, source_root)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
