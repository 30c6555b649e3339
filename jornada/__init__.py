"""Daily analytics for energy communities on Spark.

The package turns versioned ERP extracts (companies, partners, invoices,
share requests, service-pack contracts, map places and leads) into daily
metrics per community and per map pin, using only Spark's public DataFrame
API.  Layout:

* ``sources``   declared schemas, readers, the calendar and the sinks
* ``functions`` column expressions shared by many jobs (day bounds, name rules)
* ``operators`` generic temporal, enrichment, history and graph operators
* ``plans``     the data products built from the operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
