"""DataFrame plans that transform typed inputs into the marketplace's star schema."""
