"""tallyforge: load, audit, upsert and analyse vote records with Spark.

The package turns landed JSON Lines vote feeds into a typed, key-range laid
out Parquet votes table, keeps an audit of every line, and answers the weekly
outlier report plus a family of vote analytics, all as Spark DataFrame jobs.

Layout:
  sources/    readers for the input tables, JSON Lines text and tar.gz exports
  functions/  column expressions: value checks, casts and week numbering
  operators/  DataFrame -> DataFrame building blocks (audit, ranking, upsert,
              outliers, activity reports, sketches, models)
  plans/      multi-step jobs with side effects: the warehouse, ingestion
              and the per-query entry points
  streaming/  Structured Streaming versions of the feed jobs
  cli.py      ``python -m tallyforge``: ingest-data, detect-outliers, run-query
"""

__version__ = "0.1.0"
