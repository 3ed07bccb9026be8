"""Jobs that maintain and query SCD Type 2 history tables."""
