"""DataFrame operators: cleaning, quantiles, profiling, reports, features, models."""
