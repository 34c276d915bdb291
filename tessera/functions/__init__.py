"""Column-level helpers and the pluggable model interfaces (embedders, generators)."""
