"""Summaries, maintenance and warehouse transfers for online shop orders, items and payments."""
