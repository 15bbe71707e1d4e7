"""Data quality audits: duplicate keys, broken references, late-arriving rows and missing history."""
