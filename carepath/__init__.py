"""Hospital-encounter analytics on Spark.

Ingests fixed-width and headerless CSV encounter files by their layout
specifications, harmonizes schemas that drift between delivery years, and
builds per-patient timelines (30-day revisits, discharge gaps, transfers,
clean periods, events before a procedure) with the reports built on them.
"""

__version__ = "0.1.0"
