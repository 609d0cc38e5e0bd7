"""Column -> Column building blocks: text handling and trend scoring."""
