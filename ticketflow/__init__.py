"""Support-ticket analytics on Spark.

The package turns a stream of ticket events into enriched, stored tickets,
loads a warehouse from a JSON archive behind data-quality gates, scores reply
quality and synthesizes tickets.  Everything is a DataFrame -> DataFrame
function; sources, sinks, the clock and model clients are arguments.

Layout:

* ``functions``  column-level helpers (strict JSON, cue phrases, text checks)
* ``sources``    table, stream and archive readers
* ``operators``  DataFrame transformations (decode, rules, warehouse, ...)
* ``sinks``      idempotent writers (archive, upsert store, outbox, ...)
* ``streaming``  Structured Streaming jobs (triage, alarm, upsert, counts)
* ``plans``      one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
