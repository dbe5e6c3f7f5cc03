"""The library's queries and jobs over the customer, account and address tables.

Each module holds DataFrame-level builders (tables in, table out) and, for
each query, a function ``name_at(spark, folder)`` that reads the raw tables
from ``folder`` and returns the query's result as a lazy DataFrame.
"""
