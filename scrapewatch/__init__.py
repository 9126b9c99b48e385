"""scrapewatch: Spark jobs that monitor web and social-media scraping pipelines.

The library turns the tables a scraping operation keeps (hourly scrape counters,
news-portal scraper state, paid API calls, a managed table of scrape targets and
its edit log) into reports, exports and new table versions. Every job is a
DataFrame-to-DataFrame function built from Spark's own expressions, so Catalyst
prunes columns, pushes time filters into the Parquet scan and aggregates
map-side before any shuffle.

Packages:

* ``sources``    reading tables (declared schemas, registry lookup, SQL), CSV
                 export and all-or-nothing table versions.
* ``functions``  column expressions shared by the jobs (time literals, regex
                 search, display formats, JSON error logs, type classes).
* ``operators``  the reports and table mutations themselves.
* ``plans``      multi-output report jobs and incremental ingestion.
* ``streaming``  Structured Streaming versions of the live views.
"""

__version__ = "0.1.0"
