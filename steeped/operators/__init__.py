"""Distributed building blocks: dense ids, running totals, keyed picks, key-checked merges and roll-ups."""
