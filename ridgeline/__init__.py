"""ridgeline: a PySpark warehouse for CRM and ERP retail extracts.

Raw extracts are loaded into a typed bronze layer, cleaned into a silver
layer, and published as a gold star schema (customer and product dimensions
plus a sales fact), with reports on customers, products and sales trends.

Subpackages:

* ``functions`` - column expressions for the cleaning rules.
* ``operators`` - reusable DataFrame operators (latest record per key,
  version end dates, dense surrogate keys, normalised-key lookups, as-of
  costing, co-purchase graphs, sketches, sampling).
* ``sources`` - raw table readers, the CSV extract parser, catalog writes
  and the load audit table.
* ``plans`` - the silver, gold, report, quality, load and merge jobs.
* ``streaming`` - Structured Streaming versions of the sales jobs.
"""

from ridgeline.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
