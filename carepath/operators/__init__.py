"""DataFrame-to-DataFrame operators of the revisit analysis."""
