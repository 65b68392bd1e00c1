"""The gold layer: price tables and reports built from offers and their features."""
