"""Data sources: merged feed tables, drop folders of raw CSV exports, and mortgage rates."""
