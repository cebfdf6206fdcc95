"""ledgerlake: Spark jobs for public-company filings, statements, prices and ratios.

The package turns landed filing-search responses, company lookups, XBRL documents,
statement files, daily price bars and model-written reports into clean tables, and
computes profitability, liquidity, leverage, growth and price-trend ratios per filing.
Every transform is a DataFrame -> DataFrame function; jobs in ``plans`` read stored
tables from a root folder and ``streaming`` holds the incremental variants.
"""

__all__ = ["session", "schemas"]
