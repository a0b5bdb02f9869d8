"""carestar: encounter and billing analytics on Spark.

The library reads an encounter and billing warehouse in star form (visits,
encounters, billing transactions and their dimensions) and builds, as plain
Spark DataFrame plans:

* conformed dimensions (appointment statuses, service departments, places of
  service, current providers and patients),
* charge detail, ranked billing accounts and per-grain charge summaries,
* the encounter charge report (appointments and charges for a date window and
  service area, 51 columns), for one area, every area, or month by month,
* data quality checks, charge and visit analytics, a streaming running
  total and restartable incremental jobs.

Every function takes and returns DataFrames and runs no action unless its
docstring says it writes something.
"""

from carestar.params import ReportParams

__all__ = ["ReportParams"]
