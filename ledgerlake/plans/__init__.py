"""The ledger datasets, composed from the operators."""
