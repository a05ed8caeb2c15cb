"""DataFrame-to-DataFrame operators over invoice lines and their derived tables."""
