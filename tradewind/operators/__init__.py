"""DataFrame-to-DataFrame operators over frames, records, trades and metrics."""
