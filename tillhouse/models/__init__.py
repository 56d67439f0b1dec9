"""Catalogue, market basket, demand and customer models. All are deterministic."""
