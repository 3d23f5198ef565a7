"""Domain-neutral dimensional-modelling operators built from DataFrame operations."""
