"""Retail data sources: input tables, point-of-sale exports, per-shop files and submissions."""
