"""Relational operators, rankings, file and table sinks, merges, exports and audits."""
