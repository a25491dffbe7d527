"""Reference-based and reference-free translation evaluation."""
