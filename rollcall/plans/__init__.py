"""Query plans: reports, listings, rules and repairs over the stored tables."""
