"""Dunning: collection actions taken against users in arrears, and the escalation stages they reach."""
