"""Schemas, readers and writers: Parquet tables, landing CSV, warehouse tables, snapshots, JDBC."""
