"""Jobs that read an extract folder, chain operators and store study tables."""
