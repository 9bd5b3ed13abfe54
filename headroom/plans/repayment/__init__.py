"""Repayment plans: the manually maintained tracker, plans from all sources, and their outstanding debt."""
