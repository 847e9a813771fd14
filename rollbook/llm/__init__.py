"""Text and embedding preprocessing for language model training."""
