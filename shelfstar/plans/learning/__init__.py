"""Models that impute missing book categories and prices."""
