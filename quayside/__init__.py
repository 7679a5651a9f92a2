"""quayside: a two-store retail lakehouse built on Spark DataFrames.

Layers:

* ``quayside.sources``    extraction from store systems, load log, bronze landing
* ``quayside.functions``  column-level conforming and data-quality helpers
* ``quayside.operators``  set-level operators: dedup, insert-only and type-2 merges,
                          history replay, category hierarchy resolution
* ``quayside.plans``      silver entity jobs, the gold star schema, business and
                          monitoring reports, and the end-to-end refresh
* ``quayside.streaming``  Structured Streaming versions of the silver and fact loads

Every function returns a lazy DataFrame or writes through
:class:`quayside.warehouse.Warehouse`; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
