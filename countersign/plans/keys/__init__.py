"""Key-level reconciliation jobs that trace count mismatches to the row keys causing them."""
