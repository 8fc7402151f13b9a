"""rowcraft: table work on Spark.

Three families of jobs, all expressed as DataFrame plans:

* ``rowcraft.plans.exploration`` -- ratios, peaks, totals and running
  coverage over a daily per-location health feed.
* ``rowcraft.plans.cleaning`` -- date parsing, filling missing addresses from
  sibling rows, address splitting, recoding and deterministic deduplication of
  a county sales export.
* ``rowcraft.plans.ingest`` -- admitting hour assignments under a per-project
  cap, with a ledger and an audit trail; ``rowcraft.streaming`` runs the same
  rules continuously with Structured Streaming.

Reusable pieces live in ``rowcraft.functions`` (column expressions),
``rowcraft.operators`` (DataFrame-to-DataFrame operators) and
``rowcraft.sources`` (declared schemas, readers and writers).
"""

__version__ = "0.1.0"
