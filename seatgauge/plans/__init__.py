"""Named queries: each takes a session and a folder of input tables, and returns one result.

A query that stores something takes ``output``, a folder that must be unused; it defaults to a new one in the
shared folder. Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL.
"""
