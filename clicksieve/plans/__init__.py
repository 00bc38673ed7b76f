"""Predefined queries over a directory of input tables; each is a function of ``(spark, data_dir)``.

Queries that run a job use a new scratch directory and return the output written there. Where a query
can be expressed in plain SQL, the equivalent statement is stored alongside it and tests compare the results.
"""
