"""Multi-step pipelines for full rebuilds and incremental table maintenance."""
