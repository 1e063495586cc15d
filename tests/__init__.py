"""Tests for the isotherm library."""
