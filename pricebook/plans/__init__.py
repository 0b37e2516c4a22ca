"""Multi-step jobs over the price store: bootstrap, refresh, backfill and the daily run."""
