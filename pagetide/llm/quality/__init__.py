"""Document quality filtering using rules on text statistics and a trained classifier."""
