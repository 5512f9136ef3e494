"""Incremental and restartable jobs over the order feed and the price-sheet exports."""
