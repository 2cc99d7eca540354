"""Domain-independent DataFrame operations that tolerate key skew."""
