"""assay: exploratory and product analytics as composable Spark DataFrame jobs.

The package is organised by layer:

* ``assay.sources``   -- declared schemas and readers for the raw tables, snapshot sinks.
* ``assay.functions`` -- column expressions (statistical tails, calendar, bins, text parsing).
* ``assay.operators`` -- ``DataFrame -> DataFrame`` building blocks (profiling, cleaning,
  ranking, quantiles, distributions, hypothesis tests, phi-K).
* ``assay.plans``     -- end-to-end analyses over the raw tables, one function per report.
* ``assay.streaming`` -- the incremental arm monitor built on Structured Streaming.
"""

__all__ = ["session"]
