"""Storage: Parquet tables under a root folder, and CSV interchange files."""
