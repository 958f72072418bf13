"""Warehouse jobs and reports, grouped by pipeline stage.

A job takes DataFrames and a ``Warehouse`` to write to. A query takes ``(spark, data_dir)``, reads
the input tables from that directory and returns a DataFrame. Queries that run a job use a scratch
warehouse. The ``.sql`` file of the same name defines the equivalent result in DuckDB SQL.
"""
