"""Per-series and global forecasting models, and their ensemble."""
