"""Table-to-table operators built from Spark expressions."""
