"""End-to-end jobs, and one function per named query taking (spark, data_dir)."""
