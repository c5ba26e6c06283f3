"""Reports and repairs based on the audit log."""
