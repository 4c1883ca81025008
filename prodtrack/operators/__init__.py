"""Relational building blocks: filters and the plan-versus-actual joins."""
