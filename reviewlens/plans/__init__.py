"""Query plans built from the operators: ratings, places, categories,
data quality, estimates, the rating model and the text-file jobs."""
