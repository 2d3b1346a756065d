"""Every job and report, exposed as a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` is a folder of Parquet tables; see ``dataset.Dataset``. It is never modified: jobs
that write use a temporary copy. Where a result can be expressed in SQL, the constant next to the
function holds a DuckDB reference query that works pairwise, without any of the library's
optimizations. The tests compare the two results.
"""
