"""Column expressions for hashing, masking, type names, access levels, paths and SQL statements."""
