"""DataFrame transformations for baskets, splits, datasets, rankings and metrics."""
