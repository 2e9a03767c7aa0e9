"""Re-settlement of electricity supply contracts on Spark.

The package brings regulator billing statements, issued invoices and the small dimension
tables that tie them to supply contracts and distributor groups into common layouts, assigns
every fact to its contract and group, and settles what was billed against what should have
been billed, month by month and with interest. Every contract and every distributor group is
computed in the same DataFrame plan; nothing loops over pairs on the driver.

Sub-packages:

* ``sources``   -- declared schemas and readers (Parquet, JDBC, owner-scoped scans, bound SQL).
* ``functions`` -- Column expressions: text normalisation, money arithmetic, dates, interest.
* ``operators`` -- reusable DataFrame operators: scope, pair grid, contract and group matching.
* ``plans``     -- the extracts, the settlement chain, data-quality reports and full runs.
* ``sinks``     -- stored summary tables (replace by key, merge by key, append with new ids)
                   and report fan-out.
* ``streaming`` -- Structured Streaming versions of the monthly billed and definitive sums.
"""

from resettle.params import RatePeriod, Scope, Terms

__all__ = ["RatePeriod", "Scope", "Terms"]
