"""ingestflow: turn nested JSON records into clean, keyed Spark tables, in batch or as a stream.

The package is a set of plain ``DataFrame -> DataFrame`` functions plus a few jobs built from them:

* ``functions``  - column expressions (JSON decoding, ids, address and text rules)
* ``operators``  - reusable steps (unwrap, flatten, split bad records, decode, latest row per key,
                   ordered scans that stay balanced under hot keys, connected components, sketches)
* ``sources``    - table, topic, HTTP and keyed-table connectors
* ``streaming``  - Structured Streaming runners (checkpointed loads, upsert logs, monitors)
* ``plans``      - the user-profile jobs: producer, loader, topic health and profile analytics

Nothing collects records to the driver; every job is a Spark plan over whole tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
