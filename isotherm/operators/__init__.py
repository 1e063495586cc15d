"""Reusable DataFrame transformations, designed so that key skew cannot overload a task."""
