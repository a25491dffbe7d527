"""Column expressions for text processing, prompts, output cleanup and token counting."""
