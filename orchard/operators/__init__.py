"""DataFrame operators: relational, profiling, statistics, text, features, models, metrics."""
