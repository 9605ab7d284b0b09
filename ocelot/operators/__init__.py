"""Reusable DataFrame operators: event frames, link tables and revision diffs."""
