"""Multi-step plans: the checked full build and the incremental enrichment."""
