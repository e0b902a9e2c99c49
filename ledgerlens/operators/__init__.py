"""Reusable DataFrame operators: keep-first dedup, quarantine rules, size-checked joins,
skew-safe ranking, one-row figures and check rows."""
