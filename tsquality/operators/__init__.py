"""DataFrame transformations that work on any series described by a `SeriesSpec`."""
