"""Models fitted to the hourly data to validate the counterfactual's assumptions and estimate missing values."""
