"""Reusable DataFrame operators: latest version per key, top-k with ties, trailing-frame outliers,
distributed running totals and previous-row lookups over a global order, and mergeable
heavy-hitter summaries."""
