"""Domain-agnostic DataFrame operators, each designed to handle extreme skew on a single key."""
