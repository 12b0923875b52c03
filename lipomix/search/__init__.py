"""Mixture search: candidate sampling, scoring and selection."""
