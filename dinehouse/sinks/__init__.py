"""Writers: partitioned tables, report history stores, text exports and databases."""
