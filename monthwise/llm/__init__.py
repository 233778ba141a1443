"""Text preprocessing operators for LLM training. The rest of the package does not use them."""
