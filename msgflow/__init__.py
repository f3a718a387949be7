"""msgflow: messaging analytics on Spark.

Loads message and delivery-status exports, builds a one-row-per-message
lifecycle table, reports on engagement, keeps an incremental data-quality
audit log, and offers general table transforms and data assertions. Every
job is a DataFrame (or Structured Streaming) plan on built-in Spark operators.

Layout:
    functions/  Column expressions (keys, arithmetic, text, time, geo, URLs).
    operators/  DataFrame -> DataFrame jobs (lifecycle, audits, checks, ...).
    sources/    Table readers, export loaders, TSV snapshots, versioned sinks.
    plans/      Named jobs that read a data folder and return a DataFrame.
    streaming/  Structured Streaming jobs with restartable checkpoints.
"""

__version__ = "0.1.0"
