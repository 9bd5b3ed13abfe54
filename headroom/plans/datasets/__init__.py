"""The published datasets for training and inference, and the jobs that build, merge and refresh them."""
