"""DataFrame-to-DataFrame operators over the clean ledger and its derived tables."""
