"""tierflow: layered batch and streaming processing of retail order lines on Spark.

Order lines land as CSV exports.  They move through three stored layers:

* bronze - every landed row, unchanged, with load lineage and ``year/month/day``
  partitions taken from the order date;
* silver - normalised names and ISO dates, one row per (order, product, order date),
  the highest ``row_id`` winning;
* gold - distinct shipments (``gold.sales``) and per-customer order counts over
  trailing windows (``gold.customer``).

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst prunes columns, pushes filters and plans the shuffles.
Only the modules in :mod:`tierflow.sources` and :mod:`tierflow.plans` touch storage.
"""

__version__ = "0.1.0"
