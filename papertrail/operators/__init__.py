"""DataFrame operators: joins, activity matching, manifests, reports, checks, graphs, models."""
