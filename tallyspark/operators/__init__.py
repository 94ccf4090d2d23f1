"""DataFrame-to-DataFrame operators: JSON normalisation, projections and per-user features."""
