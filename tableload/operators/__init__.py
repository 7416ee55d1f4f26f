"""DataFrame operators: conform, merge, ids, registries, cascade and checks."""
