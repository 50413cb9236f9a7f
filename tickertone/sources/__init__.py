"""Readers of the landed tables and the watchlist and news-page sources."""
