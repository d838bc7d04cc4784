"""Storage for job output: layers, ledger, warehouse, snapshots, collections and scratch space."""
