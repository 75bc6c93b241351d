"""Column expressions for text, URLs, dates, HTML and XML."""
