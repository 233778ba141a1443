"""Ready-to-run queries: each takes a session and a source, and returns a DataFrame.

They bind the library to the input tables and the configuration in ``settings``. Queries that write
take an ``output`` folder, defaulting to a new one under the cluster's checkpoint directory. Each
module has a companion ``*_sql`` module with equivalent DuckDB SQL that the tests compare against.
"""
