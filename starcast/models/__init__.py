"""The rating models: fitting, tuning, scoring and recommending."""
