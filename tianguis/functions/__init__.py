"""Column expressions shared by the jobs: identity, rules, JSON values, URLs, text."""
