"""loglens: search-log, text, link-graph and message-stream analytics on Spark.

Every job is a plain function from DataFrame to DataFrame built from Spark's own
column expressions, so Catalyst plans it, pushes filters and projections into the
scan, and runs it with whole-stage code generation across a cluster.

Layout:
    functions/  column expressions (field parsing, tokenizers, integer checks)
    operators/  table-to-table transforms (counts, top-k, PageRank, sketches)
    sources/    table and stream readers, file, database and topic sinks
    streaming/  Structured Streaming jobs (per-interval, windowed, running counts)
    plans/      end-to-end jobs that read the input tables and return results
"""

__version__ = "0.1.0"
