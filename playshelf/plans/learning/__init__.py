"""Models that impute missing catalogue data, trained with MLlib and saved for later loads."""
