"""Ready-to-run jobs over a book folder: each reads the feeds it needs and applies operators."""
