"""Operators that turn raw documents, web pages and embeddings into training data for language models."""
