"""DataFrame-to-DataFrame transformations. Operators do not read tables or write results."""
