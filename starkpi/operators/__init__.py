"""Reusable DataFrame operators: star joins, slicers, measures, windows and checks."""
