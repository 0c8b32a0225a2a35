"""Models trained on comments, and the versioned model store."""
