"""Jobs that load raw inputs into the warehouse and export its tables to a database."""
