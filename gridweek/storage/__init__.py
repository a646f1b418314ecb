"""Storage for staging tables, reports, models, forecast bundles and merge-on-read tables."""
