"""DataFrame-to-DataFrame operators of the watch."""
