"""DataFrame-to-DataFrame revenue operators: metrics, trends, segments, medians, runs."""
