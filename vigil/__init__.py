"""vigil: adverse-event report datasets on Spark.

The library turns nested drug adverse-event reports into an analysis-ready
table and checks that table before modelling:

* ``sources``    read landed JSON pages, the paged report archive, drug-label
                 pages, the key-to-flag cache, and CSV exports.
* ``functions``  Column expressions (whitespace, code tests, name keys,
                 string-or-list JSON fields).
* ``operators``  DataFrame-to-DataFrame steps: feature extraction, drug keys,
                 label matching, boxed-warning enrichment, profiling, quality
                 gates, paging and modelling.
* ``plans``      whole jobs that read tables from a folder, compose operators,
                 write their outputs and return a DataFrame.
* ``streaming``  resumable Structured Streaming ingest of landed files.

Every step is expressed with built-in Spark SQL functions so that Catalyst can
prune nested columns, push filters into the scan and keep work in generated
code; nothing collects report rows on the driver.
"""

__version__ = "0.1.0"
