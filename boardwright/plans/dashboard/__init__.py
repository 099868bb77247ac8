"""The sales dashboard and its per-country and per-order views."""
