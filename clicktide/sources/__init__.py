"""Table loaders, raw-line parsers with quarantine, and file streams."""
