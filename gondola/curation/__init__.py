"""Clean model answers and reuse them to reduce the number of products sent to the model."""
