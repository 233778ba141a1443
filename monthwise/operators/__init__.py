"""Domain-independent DataFrame operations that are robust to heavily skewed keys."""
