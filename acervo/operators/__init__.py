"""DataFrame transformations that persist nothing except scratch data."""
