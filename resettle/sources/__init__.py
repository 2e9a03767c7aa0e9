"""Readers of the inputs: declared schemas, owner-scoped scans, bound SQL, JDBC ranges and statement workbooks."""
