"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenisation and packing.

Each operator takes DataFrames and returns a DataFrame; ``queries`` runs them over a data directory. The
rest of the library does not depend on this package.
"""
