"""Column-level building blocks: text decoding, tokenizing and naming rules."""
