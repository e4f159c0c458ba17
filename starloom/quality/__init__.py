"""Data quality reports on what a load rejects, drops or converts to null."""
