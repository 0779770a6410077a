"""Multi-step DataFrame transformations designed to handle data skew."""
