"""Models trained on the ledger and evaluated on held-out months."""
