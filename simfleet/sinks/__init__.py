"""Writing results: versioned parquet tables with atomic commits and keyed merges, job marks, CSV."""
