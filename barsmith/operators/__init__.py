"""DataFrame-to-DataFrame operators over bar panels and feature tables."""
