"""DataFrame operators: versioning, ranking, lookups, profiling, features,
models and metrics."""
