"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it to the end of its input, writing to a new directory under
``spark.checkpoint.dir``, and returns the job's output. Unless a query says otherwise, its stream
reads the source table in one micro-batch, so file order does not matter. To run a job continuously,
rate-limit its input or set its output location, use :mod:`windrow.jobs` or the command line.

Where a query can be expressed in SQL, a DuckDB statement of the same name is stored alongside it.
"""
