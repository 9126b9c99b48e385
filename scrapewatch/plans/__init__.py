"""Jobs with several outputs, and incremental ingestion of new counter files."""
