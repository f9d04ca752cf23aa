"""DataFrame -> DataFrame operators: cleaning, mining, profiling, integrity,
constraints, first-wins insertion, sampling and approximate aggregates."""
