"""DataFrame operators: label dictionary, metrics, model pipelines, tuning,
profiling and delivery history."""
