"""DataFrame transformations that don't depend on paths or table names."""
