"""DataFrame operators: cleaning, profiling, sampling, graphs, metrics, models, sealing."""
