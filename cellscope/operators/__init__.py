"""DataFrame operators: concurrency, mobility, station quality, ordering, enrichment,
data quality, approximate summaries, graph algorithms and the failure-risk model."""
