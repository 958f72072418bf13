"""A flight on-time performance data warehouse built on Apache Spark.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame transformations,
``sources`` readers and table storage, ``plans`` the warehouse's batch jobs and reports, and
``streaming`` its streaming jobs.
"""
