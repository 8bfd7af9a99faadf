"""stockledger: a shop's stock and sales ledger as Spark DataFrame jobs.

The library applies tables of supplier purchases and customer orders in bulk
(restocking, pricing, stock allocation, the free-unit offer, invoices and
delivery dates), checks the resulting tables for integrity, and reports on them
with joins, subtotals, rankings, subqueries and set operations. Money is exact
``decimal(19,4)`` throughout.

Layout:

- ``schemas``: declared table schemas and the business constants (``Policy``).
- ``sources``: reading tables with declared schemas, landing request logs,
  writing result tables.
- ``functions``: Column expressions (money, tax, markup, dates, name keys).
- ``operators``: reusable DataFrame operators (numbering, stock allocation,
  integrity checks, customer matching).
- ``plans``: the shop's jobs: reports, purchasing, ordering, the daily close,
  demand sketches and the forecast; ``plans.jobs`` has one entry point per job.
- ``streaming``: Structured Streaming forms of intake, allocation and the
  order notice.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions run on executors (mapInPandas passes) are shipped by value, so the
    # workers need not have this package installed or on their path.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
