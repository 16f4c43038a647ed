"""Data and model reports: profiles, data quality audits, accuracy metrics and chart tables.

Profiles do not filter their input; apply ``is_on_scale`` first to exclude invalid ratings.
"""
