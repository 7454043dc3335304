"""Column expressions for text, numbers, money, URLs and time, plus an HTML page parser."""
