"""The SQL catalog of schemas and external tables, and the requests that modify it."""
