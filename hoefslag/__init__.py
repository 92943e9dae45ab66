"""hoefslag: postcode enrichment and address extraction on Spark.

The package attaches business names and addresses to location records by Dutch
postcode (PC6), extracts business records from stored web pages of two business
directories, and keeps the resulting tables current in batch and streaming jobs.

Layout:

* ``functions``  column expressions: postcode cleaning, text, provinces, statuses
* ``sources``    parquet tables and CSV dialects (scan and sink)
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, joins, HTML nodes,
                 extraction rules, link following, connected components)
* ``plans``      the jobs: enrichment, data-quality reports, harvest, lookup
* ``streaming``  Structured Streaming and incremental (upsert) variants
"""

__version__ = "0.1.0"
