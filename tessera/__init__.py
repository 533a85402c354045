"""tessera: DataFrame analytics on Spark.

A library of DataFrame-to-DataFrame operators (``tessera.operators``), column
expressions (``tessera.functions``), readers and writers (``tessera.sources``),
ready-made batch jobs over named tables (``tessera.plans``) and Structured
Streaming jobs (``tessera.streaming``).
"""

__version__ = "0.1.0"
