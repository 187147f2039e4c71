"""Preparation of training text and embeddings at corpus scale, as Spark jobs."""
