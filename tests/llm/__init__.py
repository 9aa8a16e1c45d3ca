"""Tests for the corpus operators. All texts, conversations and URLs are synthetic."""
