"""DataFrame transformations, grouped by domain."""
