"""Reading and writing: raw tables, the raw zone, day snapshots and serving tables."""
