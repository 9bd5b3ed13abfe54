"""Default detection: the nine default triggers, the snapshot of each borrower's first default, and related reports."""
