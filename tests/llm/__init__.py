"""Tests for the corpus operators, mostly against naive pure-Python reference implementations."""
