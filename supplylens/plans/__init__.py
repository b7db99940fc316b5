"""End-to-end reports built from the operators: bids, saving, extracts,
document links, purchasing analytics, supplier identity and quality checks."""
