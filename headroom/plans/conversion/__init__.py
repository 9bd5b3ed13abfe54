"""Credit conversion factors: the share of the undrawn limit that users draw down before default."""
