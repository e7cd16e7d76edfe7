"""Trip listings and revenue reports."""
