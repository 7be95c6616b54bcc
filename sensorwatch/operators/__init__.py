"""DataFrame-to-DataFrame operators of the alert job and its analytics."""
