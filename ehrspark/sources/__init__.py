"""Reading extracts, typing delivered rows and storing result tables."""
