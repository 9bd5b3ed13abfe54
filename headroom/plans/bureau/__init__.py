"""Credit bureau responses: ratings, negative features, and the evidence of default derived from them."""
