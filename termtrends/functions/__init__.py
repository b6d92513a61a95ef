"""Column expressions: text cleaning, date handling and the trend fit kernel."""
