"""Jobs that write tables: loading the star schema, the wide play table, page refreshes,
extracts, validation and the current-tier upsert.

Each job overwrites its own output folders, so a rerun after a failure (or a lost
executor) converges to the same tables; each returns the job's main table read back.
"""
