"""DataFrame-to-DataFrame steps; each works on batch and, where stateless, on streams."""
