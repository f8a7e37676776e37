"""DataFrame-to-DataFrame operators over trips and the zone lookup."""
