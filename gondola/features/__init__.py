"""The feature table: one published row of attributes per product id."""
