"""Daily house-move digest: metrics over overlapping comparison periods, by segment, city and size."""
