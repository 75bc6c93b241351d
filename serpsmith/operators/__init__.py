"""DataFrame transformations, independent of where their inputs are stored."""
