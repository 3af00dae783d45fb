"""Vocabularies, next-token models and the Spark jobs that fit them."""
