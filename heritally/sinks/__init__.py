"""Output sinks, including Parquet tables whose writes can be safely retried after a failure."""
