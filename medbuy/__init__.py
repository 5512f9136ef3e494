"""Medicine-procurement analytics on Spark: price-sheet cleaning, company registries,
order renumbering and regional pricing, as composable DataFrame operators."""
