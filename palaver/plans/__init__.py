"""Built-in jobs that run on a directory of input tables. Each takes ``(spark, data_dir)``.

A job passes the tables to the library's operators and returns a DataFrame. Jobs that persist files,
tables or models write to a new directory under ``spark.checkpoint.dir``; call the underlying
operator to choose the output path.

If a job's result can be expressed in SQL, a ``.sql`` file of the same name is stored next to the
job. It is an independent DuckDB reference query that the tests compare the job against.
"""
