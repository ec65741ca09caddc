"""DataFrame-to-DataFrame operators: statistics, reports, listings, snapshots."""
