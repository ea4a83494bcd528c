"""DataFrame operators for per-entity time series, parameterized by column name and free of clinical logic."""
