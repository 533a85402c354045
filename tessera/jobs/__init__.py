"""Jobs over a folder of tables: each is a function ``(spark, root) -> DataFrame``
that reads the tables it needs from ``root`` and returns its result. Jobs that
publish files write them under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back."""
