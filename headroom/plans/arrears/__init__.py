"""Arrears: days past due, continuous arrears spells, and roll rates between delinquency buckets."""
