"""Registry maintenance: pending edits, title checks, and drift from the repository."""
