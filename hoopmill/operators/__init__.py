"""DataFrame transformations that neither write tables nor depend on the current time."""
