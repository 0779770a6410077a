"""Customer segmentation, plus acquisition, retention and reactivation metrics for freight customers and vendors."""
