"""Overdraft limits: the unified history from two source systems, its validity intervals, and audits of both."""
