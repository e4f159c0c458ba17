"""File and database I/O for reading raw inputs and storing tables."""
