"""Rating prediction models based on tag text and on collaborative filtering."""
