"""DataFrame-to-DataFrame steps, usable on batch frames and, where stateless, on streams."""
