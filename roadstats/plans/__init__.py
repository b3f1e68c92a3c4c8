"""The crash analyses, literal questions, per-crash views, data quality, estimates and the batch report."""
