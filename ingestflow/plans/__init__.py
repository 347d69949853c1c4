"""The user-profile jobs. Every job is a function ``(spark, folder, ...) -> DataFrame`` over the Parquet
tables in ``folder``; jobs that write (tables, topics, checkpoints) keep their files under the shared
folder named by ``spark.checkpoint.dir``."""
