"""trafficlens: web-traffic analytics on Apache Spark.

The library turns raw JSON-lines web-server access logs into a deduplicated
access log, derives page views enriched with IP geography and visitor-local
time, and compares any number of saved audience segments by time of day,
long-term trend, weekday, continent, country and page.

Every operation is a DataFrame transformation, so Catalyst plans the whole job
and the work spreads over the cluster.  Sub-packages:

* ``functions`` - ``Column -> Column`` helpers (time parsing, page names, IPs).
* ``sources``   - reading log lines and the other input tables, keyed stores.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - complete jobs: ingest, page views, reports, data quality.
* ``streaming`` - Structured Streaming ingestion and live aggregates.
"""

__version__ = "0.1.0"
