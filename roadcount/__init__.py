"""roadcount: road-camera frame analytics on Apache Spark.

Frames uploaded by road cameras are stored as objects and announced on a queue.
Spark jobs in this package drain that queue, count road users per frame (from an
object detector, or a reproducible day-part estimate when no model ran), grade
congestion, load a Parquet star schema without duplicates, and answer reports on
flow over time, vehicle mix, congestion share and individual frames.

Layout:
    functions/  column expressions (time parsing, levels, text formats, ids)
    sources/    reading input tables, the frame queue and stored objects
    operators/  reusable DataFrame operators (measurement, dimensions, sequences)
    plans/      report, audit, rollup and load jobs
    streaming/  Structured Streaming forms of the frame job and monitors
"""

__version__ = "0.1.0"
