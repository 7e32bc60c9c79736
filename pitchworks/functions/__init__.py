"""Column expressions: cleansing, dates, match scoring and event markup."""
