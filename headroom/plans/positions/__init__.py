"""Daily overdraft positions (one limit and balance per user and day) and the metrics derived from them."""
