"""Data sources and storage: extracts, landing directories and persisted tables."""
