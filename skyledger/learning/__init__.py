"""Statistical and machine learning models built on silver weather data."""
