"""Skew-resistant DataFrame operators that are independent of the credit domain."""
