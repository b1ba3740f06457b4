"""Model fitting: Spark ML heads on feature vectors and data-parallel training on images."""
