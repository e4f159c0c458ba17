"""Jobs that apply incremental updates to stored tables without a full rebuild."""
