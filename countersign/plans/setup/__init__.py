"""Pre-reconciliation checks for settings, the catalog and audit columns."""
