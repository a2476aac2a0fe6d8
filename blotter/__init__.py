"""Spark analytics for timestamped, located and coded incident reports.

The package reads a report table (one row per version of a report), keeps each
report's newest version, and answers questions about when, where and what
happened: seasonal profiles, busy blocks, period comparisons, co-moving beats,
weather-driven weekly models, data-quality audits and streaming upkeep.

Layout:

* ``sources``   -- table readers, delimited-line ingest and result writers
* ``functions`` -- column expressions shared by every analysis
* ``operators`` -- reusable DataFrame steps (versions, panels, correlation, graphs, models)
* ``plans``     -- end-to-end analyses composed from operators
* ``streaming`` -- Structured Streaming jobs over arriving reports and files
* ``jobs``      -- every analysis as a function of (spark, tables_dir)
"""

__all__ = ["jobs"]
