"""DataFrame operators: enrichment, reports, route paths, statistics, checks, graphs, models."""
