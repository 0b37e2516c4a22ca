"""pricebook: daily closing prices and buy-and-hold portfolio analytics on Spark.

Every operator is a DataFrame -> DataFrame function that composes with
``DataFrame.transform``.  Sources and sinks live in ``pricebook.sources``,
table-level operators in ``pricebook.operators``, column expressions in
``pricebook.functions``, multi-step jobs (store bootstrap, refresh, the daily
run) in ``pricebook.plans`` and the continuously updated close table in
``pricebook.streaming``.  ``pricebook.jobs`` binds each job to a folder of
Parquet tables, and ``python -m pricebook`` runs the scheduled jobs from paths.
"""

__version__ = "0.1.0"
