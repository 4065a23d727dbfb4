"""DataFrame-to-DataFrame operators: parsing, facts, the province
dimension and enrichment, reports, analytics, quantiles, topic positions,
counters and the forecast."""
