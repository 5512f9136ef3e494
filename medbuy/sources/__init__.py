"""Readers of the procurement inputs: Parquet tables, price-sheet text exports and the order feed."""
