"""End-to-end pipelines of the two workloads, the fare model and their cross-check SQL."""
