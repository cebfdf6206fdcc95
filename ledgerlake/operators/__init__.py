"""DataFrame -> DataFrame operators: filings, companies, prices, as-of joins, statements, ratios, work lists, reports, documents."""
