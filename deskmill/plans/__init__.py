"""Jobs and reports, with one package per subject area.

A job takes a ``Landing`` and a ``Warehouse``, publishes tables and returns a report. A query takes
``(spark, data_dir)`` and returns a DataFrame; a job's query runs the job against a scratch
warehouse and reads the result back. Each ``.sql`` file is a plain DuckDB SQL reference implementation
of the query with the same name, and the tests compare their results.
"""
