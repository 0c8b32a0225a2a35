"""DataFrame-to-DataFrame transformations that don't write to output sinks."""
