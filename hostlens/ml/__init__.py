"""Top-rated host classifiers trained without collecting training rows."""
