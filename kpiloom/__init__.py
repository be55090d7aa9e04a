"""kpiloom: a PySpark library for sales-force KPI marts and report-usage analytics.

Two families of jobs live here:

* the KPI mart: premiums, producer bands and headcounts per sales team, each period
  beside the same period a year earlier, rolled up an organisation hierarchy
  (team > department > area > branch) and across sales channels, and stored as an
  idempotently refreshed table;
* report usage: access-log lines turned into per-report visit counts, a categorised
  report directory and usage analytics.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans and
plans the shuffles.
"""

__version__ = "0.1.0"
