"""DataFrame-to-DataFrame operators: dictionary, merge, reconciliation, audits."""
