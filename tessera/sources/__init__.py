"""Reading the raw tables with declared schemas, and writing results."""
