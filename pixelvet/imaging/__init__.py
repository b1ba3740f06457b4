"""Small numpy helpers that Spark tasks apply to the images in each partition."""
