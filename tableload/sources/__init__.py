"""Input tables, scratch folders and the versioned target store."""
