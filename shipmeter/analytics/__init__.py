"""Reports that explain and validate the metrics in the data marts.

Team-level reports take `owners`, the result of `operators.teams.get_shown_owners`.
"""
