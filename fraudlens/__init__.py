"""Card-fraud detection and analytics on Spark DataFrames.

Modules:
  sources    reading and writing the topic of raw transaction records and the stored tables
  functions  Column builders: parsing, features, scores, levels, geography, SLA deadlines
  operators  DataFrame -> DataFrame steps: ingest, velocity windows, detector, rules,
             cases, stores, reports, models, sketches
  plans      whole jobs (batch detect-and-store, case workflow, daily rollup) and the named
             queries, each a function of (spark, tables_dir)
  streaming  Structured Streaming jobs over the topic
"""

from fraudlens.profiles import V1, V2, Profile

__all__ = ["Profile", "V1", "V2"]
