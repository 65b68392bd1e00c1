"""Load control: tracking which tables and files have been loaded."""
