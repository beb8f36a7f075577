"""DataFrame operators for mapping transformations (lookup, joiner, router, ...)."""
