"""Column functions: parsing, nested-column access, keyed randomness, distributions."""
