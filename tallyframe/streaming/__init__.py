"""Structured Streaming jobs over workbook deliveries and the restatement feed."""
