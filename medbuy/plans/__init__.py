"""Query plans over a folder of input tables, and the batch job that writes them."""
