"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that persist data also
take `work_dir`: pass the same directory to reuse or resume a previous run, or omit it to use a new one.

The `*_sql` modules are reference implementations of the corresponding jobs in DuckDB SQL, used by the tests to
verify results.
"""
