"""Entry points of whole jobs; each takes (spark, folder of input tables)."""
