"""Output storage: versioned Parquet tables, scripts, and the cluster's shared scratch folder."""
