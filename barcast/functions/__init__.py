"""Column expressions: date parsing, trading days, weekday counts and min-max scaling."""
