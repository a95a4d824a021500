"""Column-level rules: tolerant parsing of landing text, JSON features, bands and grades."""
