"""Runnable jobs. Each takes ``(spark, data_dir)``, wires input tables to operators and returns a DataFrame.

Jobs that write tables also take an ``output_dir``. Reuse it to overwrite or resume from a previous run's
output. If it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
