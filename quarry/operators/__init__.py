"""DataFrame-to-DataFrame operators, grouped by application."""
