"""Readers: file datasets, census tables, line-table landings, JSON history."""
