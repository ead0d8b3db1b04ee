"""DataFrame transformations for the daily pipeline, and the skew-safe utilities they use."""
