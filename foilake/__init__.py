"""foilake: Spark jobs that turn public-records request logs into one validated dataset.

The package is a library of lazy ``DataFrame -> DataFrame`` operators:

* ``functions``  - Column expressions (cleaning, parsing, vocabularies).
* ``sources``    - readers for the landed tables, CSV feeds, JSON summaries and files.
* ``operators``  - record-level operators: presets per feed, audits, linkage,
                   attachments, page extraction and aggregate reports.
* ``plans``      - ready-made jobs of the form ``job(spark, tables_dir) -> DataFrame``.
* ``streaming``  - the Structured Streaming form of the staged-record upsert.

Operators never collect data to the driver; problems are returned as rows.
"""

__version__ = "0.1.0"
