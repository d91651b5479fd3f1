"""DataFrame operators: place and feed preparation, spatial matching, grouped statistics,
area membership, runs of days, graph components, upserts and per-group models."""
