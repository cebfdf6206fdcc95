"""DuckDB SQL stating what several queries return, over the tables registered as views.

Written in the literal per-row form (correlated ``LIMIT 1`` look-ups, plain window ranks)
so it does not share the Spark jobs' rewrites; the tests compare the two.
"""

# Canonical filing rows: non-empty ticker and accession, one per accession.
CANONICAL_FILINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY AccessionNumber
                               ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
  FROM filing_metadata
  WHERE Ticker IS NOT NULL AND Ticker <> '' AND AccessionNumber IS NOT NULL AND AccessionNumber <> ''
) WHERE rn = 1
"""

_UTC_DAY = "CAST(timezone('UTC', p.date) AS DATE)"


def _asof(ticker: str, probe: str, field: str) -> str:
    return f"""(SELECT {field} FROM price_data p
        WHERE p.ticker = {ticker} AND {_UTC_DAY} BETWEEN {probe} - 7 AND {probe}
        ORDER BY {_UTC_DAY} DESC, p.date DESC, p.adj_close DESC NULLS LAST LIMIT 1)"""


ASOF_PRICE_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL})
SELECT c.AccessionNumber AS accession_number, c.Ticker AS ticker, c.ReportEndDate AS probe_date,
       {_asof('c.Ticker', 'c.ReportEndDate', _UTC_DAY)} AS price_date,
       {_asof('c.Ticker', 'c.ReportEndDate', 'p.adj_close')} AS price
FROM canon c WHERE c.ReportEndDate IS NOT NULL
"""

PRICE_TREND_RATIO_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL}),
px AS (
  SELECT c.AccessionNumber AS accession_number, c.Ticker AS ticker,
         {_asof('c.Ticker', '(c.FiledDate - 20)', 'p.adj_close')} AS p20,
         {_asof('c.Ticker', '(c.FiledDate - 50)', 'p.adj_close')} AS p50
  FROM canon c WHERE c.FiledDate IS NOT NULL
)
SELECT accession_number, ticker, p20, p50,
       CASE WHEN p50 IS NULL OR p50 = 0 OR NOT isfinite(p20 / p50) THEN NULL ELSE p20 / p50 END AS price_trend_ratio
FROM px
"""

PRIOR_FILING_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL})
SELECT c.AccessionNumber AS accession_number, c.Ticker AS ticker, c.ReportEndDate AS report_end_date,
  (SELECT p.AccessionNumber FROM canon p WHERE p.Ticker = c.Ticker AND p.ReportEndDate < c.ReportEndDate
   ORDER BY p.ReportEndDate DESC, p.AccessionNumber DESC LIMIT 1) AS prior_accession_number,
  (SELECT p.ReportEndDate FROM canon p WHERE p.Ticker = c.Ticker AND p.ReportEndDate < c.ReportEndDate
   ORDER BY p.ReportEndDate DESC, p.AccessionNumber DESC LIMIT 1) AS prior_report_end_date
FROM canon c WHERE c.ReportEndDate IS NOT NULL
"""

DEDUPE_FILING_METADATA_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY AccessionNumber
                               ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
  FROM filing_metadata WHERE AccessionNumber IS NOT NULL AND AccessionNumber <> ''
) WHERE rn = 1
"""

TICKER_UNIVERSE_SQL = "SELECT DISTINCT Ticker AS ticker FROM filing_metadata WHERE Ticker IS NOT NULL AND Ticker <> ''"

PRICE_HIGH_WATER_SQL = """
SELECT ticker, CAST(timezone('UTC', max(date)) AS DATE) AS last_date
FROM price_data WHERE ticker IS NOT NULL GROUP BY ticker
"""

PRICE_FETCH_WINDOWS_SQL = f"""
WITH u AS ({TICKER_UNIVERSE_SQL}), m AS ({PRICE_HIGH_WATER_SQL}),
w AS (
  SELECT u.ticker, coalesce(m.last_date + 1, DATE '2026-01-02' - 3652) AS start_date, DATE '2026-01-03' AS end_date
  FROM u LEFT JOIN m ON u.ticker = m.ticker
)
SELECT * FROM w WHERE start_date < end_date
"""

DAILY_PRICE_SERIES_SQL = """
SELECT ticker, day, open, high, low, adj_close, volume, loads FROM (
  SELECT ticker, CAST(timezone('UTC', date) AS DATE) AS day, open, high, low, adj_close, volume,
         count(*) OVER (PARTITION BY ticker, CAST(timezone('UTC', date) AS DATE)) AS loads,
         row_number() OVER (PARTITION BY ticker, CAST(timezone('UTC', date) AS DATE)
                            ORDER BY date DESC, adj_close DESC NULLS LAST, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM price_data WHERE ticker IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""

PRICE_RESTATEMENT_CHECK_SQL = """
SELECT ticker, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_rows, count(DISTINCT adj_close) AS n_values,
       min(adj_close) AS min_close, max(adj_close) AS max_close,
       CASE WHEN min(adj_close) > 0 THEN max(adj_close) / min(adj_close) END AS spread
FROM price_data WHERE ticker IS NOT NULL AND date IS NOT NULL AND adj_close IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT adj_close) >= 2
"""

DISTINCT_PRICE_TICKERS_BY_MONTH_SQL = """
SELECT date_trunc('month', CAST(timezone('UTC', date) AS DATE))::DATE AS month, count(DISTINCT ticker) AS tickers,
       count(*) AS rows
FROM price_data WHERE ticker IS NOT NULL AND date IS NOT NULL AND adj_close IS NOT NULL GROUP BY 1
"""

DUPLICATE_ACCESSIONS_SQL = """
SELECT AccessionNumber AS accession_number, count(*) AS copies, count(DISTINCT Ticker) AS tickers,
       count(DISTINCT FiledDate) AS filed_dates, min(FiledDate) AS first_filed, max(FiledDate) AS last_filed
FROM filing_metadata WHERE AccessionNumber IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

PENDING_RATIOS_SQL = """
SELECT m.Ticker, m.ReportEndDate, m.FiledDate, m.AccessionNumber FROM filing_metadata m
WHERE m.Ticker IS NOT NULL AND m.ReportEndDate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM financial_ratios r WHERE r.accession_number = m.AccessionNumber)
"""

FILTER_FORM_TYPES_SQL = "SELECT * FROM filing_metadata WHERE FormType IN ('10-K', '10-Q')"

NORMALIZE_SIC_SQL = r"""
SELECT entry_key, sic,
       CASE WHEN regexp_matches(regexp_replace(sic, '^\s+|\s+$', '', 'g'), '^[0-9]{3}')
            THEN lpad(regexp_extract(regexp_replace(sic, '^\s+|\s+$', '', 'g'), '^([0-9]{3,4})', 1), 4, '0') END AS code
FROM company_bulk
"""

CLASSIFY_SIC_SQL = f"""
WITH c AS ({NORMALIZE_SIC_SQL}), n AS (SELECT entry_key, code, CAST(code AS INTEGER) AS x FROM c)
SELECT entry_key, code,
  CASE WHEN x >= 100 AND x < 1000 THEN 'Basic Materials' WHEN x >= 1000 AND x < 1500 THEN 'Basic Materials'
       WHEN x >= 1500 AND x < 1800 THEN 'Industrials' WHEN x >= 2000 AND x < 4000 THEN 'Industrials'
       WHEN x >= 4000 AND x < 5000 THEN 'Industrials' WHEN x >= 5000 AND x < 5200 THEN 'Consumer Cyclical'
       WHEN x >= 5200 AND x < 6000 THEN 'Consumer Cyclical' WHEN x >= 6000 AND x < 6800 THEN 'Financial Services'
       WHEN x >= 7000 AND x < 9000 THEN 'Consumer Defensive' WHEN x >= 9000 AND x < 10000 THEN 'Industrials' END AS sector,
  CASE WHEN x >= 100 AND x < 1000 THEN 'Agriculture' WHEN x >= 1000 AND x < 1500 THEN 'Mining'
       WHEN x >= 1500 AND x < 1800 THEN 'Construction' WHEN x >= 2000 AND x < 4000 THEN 'Manufacturing'
       WHEN x >= 4000 AND x < 5000 THEN 'Transportation & Utilities' WHEN x >= 5000 AND x < 5200 THEN 'Wholesale Trade'
       WHEN x >= 5200 AND x < 6000 THEN 'Retail' WHEN x >= 6000 AND x < 6800 THEN 'Finance & Insurance'
       WHEN x >= 7000 AND x < 9000 THEN 'Services' WHEN x >= 9000 AND x < 10000 THEN 'Public Administration' END AS industry
FROM n
"""

_RATIOS = ["debt_to_equity", "fcf_yield", "current_ratio", "roe", "gross_margin", "operating_margin",
           "quick_ratio", "eps", "eps_change", "revenue_growth", "price_trend_ratio"]

DROP_EMPTY_RATIOS_SQL = "SELECT * FROM financial_ratios WHERE " + " OR ".join(
    f"({r} IS NOT NULL AND isfinite({r}))" for r in _RATIOS)

LATEST_FILINGS_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY FiledDate DESC NULLS LAST, Ticker, AccessionNumber) AS INTEGER) AS rank,
       Ticker AS ticker, AccessionNumber AS accession_number, FiledDate AS filed_date
FROM canon ORDER BY rank LIMIT 100
"""

NEWS_WINDOWS_SQL = """
WITH canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY AccessionNumber
                                 ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
    FROM filing_metadata
    WHERE Ticker IS NOT NULL AND Ticker <> '' AND AccessionNumber IS NOT NULL AND AccessionNumber <> ''
      AND FormType IN ('10-K', '10-Q') AND FiledDate IS NOT NULL
  ) WHERE rn = 1
)
SELECT AccessionNumber AS accession_number, Ticker AS ticker, FiledDate - 30 AS start_date, FiledDate AS end_date FROM canon
"""

VALIDATE_DOCUMENTS_SQL = """
SELECT path, octet_length(content) AS size, octet_length(content) > 100 AS download_ok,
       octet_length(content) >= 100 AS analysis_ok, coalesce(starts_with(hex(content), '25504446'), false) AS looks_pdf
FROM filing_pdfs
"""

SCAN_FILING_FEED_SQL = """
SELECT poll_id, polled_at, CAST(i - 1 AS INTEGER) AS position, filings[i].ticker AS ticker,
       filings[i].accessionNo AS accessionNo, filings[i].formType AS formType, filings[i].filedAt AS filedAt,
       filings[i].periodOfReport AS periodOfReport, filings[i].linkToFilingDetails AS linkToFilingDetails,
       filings[i].companyName AS companyName, filings[i].cik AS cik, filings[i].primaryExchange AS primaryExchange
FROM feed_polls, range(1, len(filings) + 1) t(i)
"""

NEW_FILINGS_SQL = f"""
WITH h AS ({SCAN_FILING_FEED_SQL})
SELECT poll_id, position, upper(ticker) AS ticker, replace(accessionNo, '-', '') AS accession_number FROM h
WHERE replace(accessionNo, '-', '') IS NOT NULL AND replace(accessionNo, '-', '') <> ''
  AND NOT EXISTS (SELECT 1 FROM filing_metadata m WHERE m.AccessionNumber = replace(h.accessionNo, '-', ''))
"""

SCAN_STORED_TABLES_SQL = "SELECT ticker, date, open, high, low, adj_close, volume FROM price_data WHERE ticker = 'KRV.B'"

RATIO_HISTORY_SQL = """
WITH one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_number
                                 ORDER BY created_at DESC, roe DESC NULLS LAST, ticker DESC) AS rn
    FROM financial_ratios WHERE data_source = 'gcs'
  ) WHERE rn = 1
), h AS (
  SELECT ticker, accession_number, report_end_date, roe, gross_margin, debt_to_equity,
         CAST(row_number() OVER w AS INTEGER) AS seq,
         lag(accession_number) OVER w AS prev_accession_number, lag(roe) OVER w AS prev_roe,
         lag(gross_margin) OVER w AS prev_gm, lag(debt_to_equity) OVER w AS prev_de
  FROM one WINDOW w AS (PARTITION BY ticker ORDER BY report_end_date, accession_number)
)
SELECT ticker, accession_number, report_end_date, seq, prev_accession_number, roe - prev_roe AS roe_change,
       gross_margin - prev_gm AS gross_margin_change, debt_to_equity - prev_de AS debt_to_equity_change
FROM h
"""


def _sic_code(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{3}}') "
            f"THEN lpad(regexp_extract({t}, '^([0-9]{{3,4}})', 1), 4, '0') END")


# SIC ranges (lower bound included, upper excluded) with sector and industry, first match wins.
_SIC_RANGES = [
    (100, 1000, "Basic Materials", "Agriculture"), (1000, 1500, "Basic Materials", "Mining"),
    (1500, 1800, "Industrials", "Construction"), (2000, 4000, "Industrials", "Manufacturing"),
    (4000, 5000, "Industrials", "Transportation & Utilities"), (5000, 5200, "Consumer Cyclical", "Wholesale Trade"),
    (5200, 6000, "Consumer Cyclical", "Retail"), (6000, 6800, "Financial Services", "Finance & Insurance"),
    (7000, 9000, "Consumer Defensive", "Services"), (9000, 10000, "Industrials", "Public Administration"),
]


def _sic_field(code: str, i: int) -> str:
    whens = " ".join(f"WHEN TRY_CAST({code} AS INTEGER) >= {lo} AND TRY_CAST({code} AS INTEGER) < {hi} THEN '{r[i]}'"
                     for lo, hi, *r in _SIC_RANGES)
    return f"CASE {whens} END"


_HITS = """
SELECT poll_id, polled_at, lookback_hours, CAST(i - 1 AS INTEGER) AS position, filings[i].ticker AS ticker,
       filings[i].accessionNo AS accessionNo, filings[i].formType AS formType, filings[i].filedAt AS filedAt,
       filings[i].periodOfReport AS periodOfReport, filings[i].linkToFilingDetails AS linkToFilingDetails,
       filings[i].companyName AS companyName, filings[i].cik AS cik, filings[i].primaryExchange AS primaryExchange
FROM feed_polls, range(1, len(filings) + 1) t(i)
"""

SCAN_COMPANY_LOOKUPS_SQL = """
WITH b AS (
  SELECT upper(ticker) AS ticker, sic,
         row_number() OVER (PARTITION BY upper(ticker) ORDER BY TRY_CAST(entry_key AS BIGINT) DESC) AS rn
  FROM company_bulk WHERE sic IS NOT NULL AND sic <> ''
), d AS (
  SELECT ticker, results[1] AS r, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn
  FROM company_details WHERE len(results) > 0
)
SELECT ticker, 'bulk' AS source, NULL::VARCHAR AS cik, sic, NULL::VARCHAR AS exchange FROM b WHERE rn = 1
UNION ALL
SELECT ticker, 'detail', nullif(r.cik, ''), nullif(r.sic, ''), nullif(r.exchange, '') FROM d WHERE rn = 1
"""


def _profiles(tickers_sql: str) -> str:
    return f"""
    WITH t AS ({tickers_sql}), lk AS ({SCAN_COMPANY_LOOKUPS_SQL}),
    b AS (SELECT ticker, {_sic_code('sic')} AS code FROM lk WHERE source = 'bulk'),
    d AS (SELECT ticker, cik, {_sic_code('sic')} AS code, exchange FROM lk WHERE source = 'detail'),
    p AS (
      SELECT t.ticker,
             CASE WHEN b.code IS NOT NULL THEN 'bulk' WHEN d.ticker IS NOT NULL THEN 'detail' ELSE 'none' END AS source,
             CASE WHEN b.code IS NULL THEN d.cik END AS cik,
             CASE WHEN b.code IS NOT NULL THEN b.code ELSE d.code END AS sic,
             CASE WHEN b.code IS NULL THEN d.exchange END AS exchange
      FROM t LEFT JOIN b ON b.ticker = t.ticker LEFT JOIN d ON d.ticker = t.ticker
    )
    SELECT ticker, source, cik, sic, exchange, {_sic_field('sic', 0)} AS sector, {_sic_field('sic', 1)} AS industry FROM p
    """


_FEED_TICKERS = f"SELECT DISTINCT upper(ticker) AS ticker FROM ({_HITS}) WHERE ticker IS NOT NULL AND ticker <> ''"
RESOLVE_COMPANIES_SQL = _profiles(_FEED_TICKERS)

UNSEEN_TICKERS_SQL = f"""
WITH f AS ({_FEED_TICKERS}), lk AS ({SCAN_COMPANY_LOOKUPS_SQL})
SELECT ticker FROM f WHERE ticker NOT IN (
  SELECT ticker FROM lk WHERE source = 'bulk' AND {_sic_code('sic')} IS NOT NULL)
"""

_NORMALIZED = f"""
SELECT poll_id, position, nullif(upper(ticker), '') AS Ticker,
       CAST(try_strptime(substr(periodOfReport, 1, 10), '%Y-%m-%d') AS DATE) AS ReportEndDate,
       CAST(try_strptime(substr(filedAt, 1, 10), '%Y-%m-%d') AS DATE) AS FiledDate,
       nullif(formType, '') AS FormType, nullif(replace(accessionNo, '-', ''), '') AS AccessionNumber,
       nullif(linkToFilingDetails, '') AS LinkToFilingDetails, NULL::VARCHAR AS SIC, NULL::VARCHAR AS Sector,
       NULL::VARCHAR AS Industry, nullif(companyName, '') AS CompanyName, nullif(cik, '') AS CIK,
       nullif(primaryExchange, '') AS PrimaryExchange, NULL::VARCHAR AS IncomeStatementURI,
       NULL::VARCHAR AS BalanceSheetURI, NULL::VARCHAR AS CashFlowURI
FROM ({_HITS})
"""
NORMALIZE_FILINGS_SQL = _NORMALIZED

_ENRICHED_COLUMNS = """n.Ticker, n.ReportEndDate, n.FiledDate, n.FormType, n.AccessionNumber, n.LinkToFilingDetails,
       p.sic AS SIC, p.sector AS Sector, p.industry AS Industry, n.CompanyName,
       coalesce(nullif(n.CIK, ''), p.cik) AS CIK, coalesce(nullif(p.exchange, ''), nullif(n.PrimaryExchange, '')) AS PrimaryExchange,
       n.IncomeStatementURI, n.BalanceSheetURI, n.CashFlowURI"""

ENRICH_FILINGS_SQL = f"""
WITH n AS ({_NORMALIZED}), p AS ({RESOLVE_COMPANIES_SQL})
SELECT n.poll_id, n.position, {_ENRICHED_COLUMNS}
FROM n LEFT JOIN p ON p.ticker = n.Ticker
"""

INGEST_FILINGS_SQL = f"""
WITH h AS ({_HITS}),
c AS (
  SELECT *, replace(accessionNo, '-', '') AS acc, try_strptime(filedAt, '%Y-%m-%dT%H:%M:%S%z') AS fi FROM h
),
k AS (
  SELECT * FROM c
  WHERE fi BETWEEN polled_at - lookback_hours * INTERVAL 1 HOUR AND polled_at
    AND formType IN ('10-K', '10-Q') AND ticker <> '' AND filedAt <> '' AND periodOfReport <> ''
    AND acc <> '' AND linkToFilingDetails <> ''
    AND NOT EXISTS (SELECT 1 FROM filing_metadata m WHERE m.AccessionNumber = c.acc)
),
w AS (SELECT *, row_number() OVER (PARTITION BY acc ORDER BY fi DESC, upper(ticker), poll_id, position) AS rn FROM k),
n AS (
  SELECT upper(ticker) AS Ticker,
         CAST(try_strptime(substr(periodOfReport, 1, 10), '%Y-%m-%d') AS DATE) AS ReportEndDate,
         CAST(try_strptime(substr(filedAt, 1, 10), '%Y-%m-%d') AS DATE) AS FiledDate,
         formType AS FormType, acc AS AccessionNumber, linkToFilingDetails AS LinkToFilingDetails,
         nullif(companyName, '') AS CompanyName, nullif(cik, '') AS CIK, nullif(primaryExchange, '') AS PrimaryExchange,
         NULL::VARCHAR AS IncomeStatementURI, NULL::VARCHAR AS BalanceSheetURI, NULL::VARCHAR AS CashFlowURI
  FROM w WHERE rn = 1
),
p AS ({RESOLVE_COMPANIES_SQL})
SELECT {_ENRICHED_COLUMNS} FROM n LEFT JOIN p ON p.ticker = n.Ticker
"""

NEW_FILING_MANIFEST_SQL = f"""
SELECT Ticker AS ticker, AccessionNumber AS accession_number, LinkToFilingDetails AS link
FROM ({INGEST_FILINGS_SQL}) WHERE Ticker <> '' AND AccessionNumber <> '' AND LinkToFilingDetails <> ''
"""

FEED_COVERAGE_SQL = f"""
WITH h AS (
  SELECT *, replace(accessionNo, '-', '') AS acc,
         try_strptime(filedAt, '%Y-%m-%dT%H:%M:%S%z') BETWEEN polled_at - lookback_hours * INTERVAL 1 HOUR AND polled_at AS inw
  FROM ({_HITS})
),
first_seen AS (SELECT acc, min((polled_at, poll_id)) AS f FROM h WHERE acc <> '' GROUP BY acc),
agg AS (
  SELECT h.poll_id,
         count(*) FILTER (WHERE inw) AS in_window,
         count(*) FILTER (WHERE formType LIKE '%/A') AS amendments,
         count(DISTINCT h.acc) FILTER (WHERE h.acc <> '') AS distinct_accessions,
         count(*) FILTER (WHERE h.acc IN (SELECT AccessionNumber FROM filing_metadata WHERE AccessionNumber IS NOT NULL)) AS already_stored,
         count(*) FILTER (WHERE (h.polled_at, h.poll_id) > fs.f) AS seen_before
  FROM h LEFT JOIN first_seen fs ON fs.acc = h.acc GROUP BY h.poll_id
)
SELECT p.poll_id, p.polled_at, CAST(coalesce(len(p.filings), 0) AS BIGINT) AS hits,
       coalesce(a.in_window, 0) AS in_window, coalesce(a.amendments, 0) AS amendments,
       coalesce(a.distinct_accessions, 0) AS distinct_accessions, coalesce(a.already_stored, 0) AS already_stored,
       coalesce(a.seen_before, 0) AS seen_before
FROM feed_polls p LEFT JOIN agg a ON a.poll_id = p.poll_id
"""

COMPANY_PROFILES_SQL = f"""
WITH st AS (
  SELECT upper(Ticker) AS ticker, CIK, PrimaryExchange,
         row_number() OVER (PARTITION BY upper(Ticker) ORDER BY FiledDate DESC NULLS LAST, AccessionNumber ASC NULLS LAST) AS rn
  FROM filing_metadata WHERE Ticker IS NOT NULL AND Ticker <> ''
), p AS ({_profiles("SELECT DISTINCT ticker FROM st")})
SELECT p.ticker, p.source, coalesce(p.cik, st.CIK) AS cik, p.sic, coalesce(p.exchange, st.PrimaryExchange) AS exchange,
       p.sector, p.industry
FROM p LEFT JOIN st ON st.ticker = p.ticker AND st.rn = 1
"""

ARTIFACT_PATHS_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL})
SELECT AccessionNumber AS accession_number, Ticker AS ticker,
       'pdfs/' || Ticker || '_' || AccessionNumber || '.pdf' AS pdf_path,
       'filing-analysis/' || Ticker || '_' || AccessionNumber || '.txt' AS filing_report_path,
       'headline-assessment/' || Ticker || '_' || AccessionNumber || '.txt' AS news_report_path
FROM canon
"""

PENDING_DOCUMENTS_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT Ticker, replace(AccessionNumber, '-', '') AS acc, LinkToFilingDetails, FiledDate,
           row_number() OVER (PARTITION BY replace(AccessionNumber, '-', '')
                              ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
    FROM filing_metadata WHERE Ticker <> '' AND AccessionNumber <> '' AND LinkToFilingDetails <> ''
  ) WHERE rn = 1
)
SELECT Ticker AS ticker, acc AS accession_number, LinkToFilingDetails AS link, FiledDate AS filed_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM filing_pdfs p WHERE regexp_extract(p.path, '[^/]*$') = c.Ticker || '_' || c.acc || '.pdf')
"""

PENDING_STATEMENTS_SQL = r"""
WITH done AS (
  SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '([^_]*)\.csv$', 1) AS acc
  FROM statement_files WHERE path LIKE '%.csv'
), c AS (
  SELECT * FROM (
    SELECT Ticker, AccessionNumber,
           row_number() OVER (PARTITION BY AccessionNumber ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
    FROM filing_metadata WHERE FormType IN ('10-K', '10-Q') AND Ticker <> '' AND AccessionNumber <> ''
  ) WHERE rn = 1
)
SELECT Ticker AS ticker, AccessionNumber AS accession_number FROM c WHERE AccessionNumber NOT IN (SELECT acc FROM done)
"""

VALIDATE_FILINGS_SQL = r"""
WITH m AS (SELECT *, regexp_replace(coalesce(Ticker, ''), '^\s+|\s+$', '', 'g') = '' AS no_t,
                     regexp_replace(coalesce(AccessionNumber, ''), '^\s+|\s+$', '', 'g') = '' AS no_a,
                     regexp_replace(coalesce(LinkToFilingDetails, ''), '^\s+|\s+$', '', 'g') = '' AS no_l
           FROM filing_metadata)
SELECT Ticker, AccessionNumber, 'download' AS stage,
       CASE WHEN no_t THEN 'Ticker' WHEN no_a THEN 'AccessionNumber' WHEN no_l THEN 'LinkToFilingDetails' END FROM m
UNION ALL
SELECT Ticker, AccessionNumber, 'ratios',
       CASE WHEN no_t THEN 'Ticker' WHEN no_a THEN 'AccessionNumber' WHEN ReportEndDate IS NULL THEN 'ReportEndDate'
            WHEN FiledDate IS NULL THEN 'FiledDate' END FROM m
UNION ALL
SELECT Ticker, AccessionNumber, 'extraction',
       CASE WHEN no_t THEN 'Ticker' WHEN no_a THEN 'AccessionNumber'
            WHEN regexp_matches(Ticker || AccessionNumber, '[^\x00-\x7F]') THEN 'non_ascii' END FROM m
"""

ATTACH_STATEMENT_URIS_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder,
         regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)_[^_]*\.csv$', 1) AS t,
         regexp_extract(regexp_extract(path, '[^/]*$'), '_([^_]*)\.csv$', 1) AS a
  FROM statement_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '_[^_]*\.csv$')
), u AS (
  SELECT t, a, max(path) FILTER (WHERE folder = 'income') AS inc, max(path) FILTER (WHERE folder = 'balance') AS bal,
         max(path) FILTER (WHERE folder = 'cashflow') AS cf
  FROM f GROUP BY t, a
)
SELECT m.Ticker, m.ReportEndDate, m.FiledDate, m.FormType, m.AccessionNumber, m.LinkToFilingDetails, m.SIC, m.Sector,
       m.Industry, m.CompanyName, m.CIK, m.PrimaryExchange, coalesce(u.inc, m.IncomeStatementURI),
       coalesce(u.bal, m.BalanceSheetURI), coalesce(u.cf, m.CashFlowURI)
FROM filing_metadata m LEFT JOIN u ON u.t = m.Ticker AND u.a = m.AccessionNumber
"""

_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, {_DEC}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


_BARS = rf"""
SELECT ticker,
       CASE WHEN regexp_matches(trim(bar_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN try_strptime(trim(bar_date) || ' 00:00:00+00:00', '%Y-%m-%d %H:%M:%S%z')
            ELSE try_strptime(trim(bar_date), '%Y-%m-%d %H:%M:%S%z') END AS date,
       {_num('bar_open')} AS open, {_num('bar_high')} AS high, {_num('bar_low')} AS low, {_num('bar_close')} AS adj_close,
       CASE WHEN regexp_matches(regexp_replace(bar_volume, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(bar_volume, '^\s+|\s+$', '', 'g') AS BIGINT) END AS volume
FROM price_bars
"""
NORMALIZE_PRICES_SQL = f"SELECT * FROM ({_BARS}) WHERE date IS NOT NULL"

INCREMENTAL_PRICES_SQL = f"""
WITH w AS ({PRICE_FETCH_WINDOWS_SQL}), b AS ({NORMALIZE_PRICES_SQL})
SELECT b.* FROM b JOIN w ON w.ticker = b.ticker
WHERE CAST(timezone('UTC', b.date) AS DATE) >= w.start_date AND CAST(timezone('UTC', b.date) AS DATE) < w.end_date
"""

PARSE_RATIO_RESPONSES_SQL = "SELECT ticker, accession_number, requested_at, " + ", ".join(
    f"""CASE WHEN json_type(json_extract(ok, '$.{r}')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
             THEN {_num(f"json_extract_string(ok, '$.{r}')")} END AS {r}"""
    for r in _RATIOS[:-1]
) + """
FROM (SELECT *, CASE WHEN json_valid(response) THEN CASE WHEN json_type(response) = 'OBJECT' THEN response END END AS ok
      FROM ratio_responses)
"""


SCAN_ARTIFACTS_SQL = r"""
SELECT 'pdf' AS kind, path, length FROM filing_pdfs WHERE regexp_matches(path, '(?i)\.pdf$')
UNION ALL
SELECT CASE WHEN path LIKE '%/filing-analysis/%' THEN 'filing_report' ELSE 'news_report' END, path, octet_length(encode(body))
FROM report_files WHERE regexp_matches(path, '(?i)\.txt$') AND (path LIKE '%/filing-analysis/%' OR path LIKE '%/headline-assessment/%')
UNION ALL
SELECT 'statement', path, size FROM statement_files WHERE path LIKE '%.csv'
"""

_NAME = r"regexp_extract(path, '[^/]*$')"
PARSE_ARTIFACT_PATHS_SQL = rf"""
WITH p AS (SELECT path, regexp_replace({_NAME}, '(?i)\.pdf$', '') AS stem FROM filing_pdfs),
t AS (SELECT path, regexp_replace({_NAME}, '(?i)\.txt$', '') AS stem FROM report_files),
split AS (
  SELECT path, 'pdf' AS kind, stem FROM p UNION ALL SELECT path, 'txt', stem FROM t
), ok AS (
  SELECT path, kind, CASE WHEN strpos(stem, '_') > 1 AND strpos(stem, '_') < length(stem) THEN true ELSE false END AS good, stem
  FROM split
)
SELECT path, kind, CASE WHEN good THEN upper(split_part(stem, '_', 1)) END AS ticker,
       CASE WHEN good THEN substr(stem, strpos(stem, '_') + 1) END AS accession_number,
       CASE WHEN good THEN 'ok' ELSE 'skipped_parse' END AS status
FROM ok
UNION ALL
SELECT path, 'csv',
       CASE WHEN {_NAME} LIKE '%.csv' AND strpos({_NAME}, '_') > 0 THEN regexp_extract({_NAME}, '^(.*)_[^_]*\.csv$', 1) END,
       CASE WHEN {_NAME} LIKE '%.csv' THEN regexp_extract({_NAME}, '([^_]*)\.csv$', 1) END,
       CASE WHEN {_NAME} LIKE '%.csv' THEN 'ok' ELSE 'skipped_parse' END
FROM statement_files
"""

PENDING_REPORTS_SQL = rf"""
WITH pdf AS (
  SELECT upper(split_part(stem, '_', 1)) AS ticker, substr(stem, strpos(stem, '_') + 1) AS acc
  FROM (SELECT regexp_replace({_NAME}, '(?i)\.pdf$', '') AS stem FROM filing_pdfs)
  WHERE strpos(stem, '_') > 1 AND strpos(stem, '_') < length(stem)
), fr AS (
  SELECT DISTINCT acc, min(ticker) AS ticker FROM pdf
  WHERE NOT EXISTS (SELECT 1 FROM report_files r WHERE ends_with(r.path, '/filing-analysis/' || pdf.ticker || '_' || pdf.acc || '.txt'))
  GROUP BY acc
), canon AS (
  SELECT * FROM (
    SELECT Ticker, replace(AccessionNumber, '-', '') AS acc,
           row_number() OVER (PARTITION BY replace(AccessionNumber, '-', '') ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
    FROM filing_metadata WHERE FormType IN ('10-K', '10-Q') AND Ticker <> '' AND AccessionNumber <> ''
  ) WHERE rn = 1
), news AS (
  SELECT regexp_replace({_NAME}, '(?i)\.txt$', '') AS stem FROM report_files
  WHERE path LIKE '%/headline-assessment/%' AND NOT starts_with(body, 'Error:')
)
SELECT 'filing_report' AS kind, ticker, acc AS accession_number FROM fr
UNION ALL
SELECT 'news_report', Ticker, acc FROM canon WHERE Ticker || '_' || acc NOT IN (SELECT stem FROM news)
"""

FILING_COMPLETENESS_SQL = rf"""
WITH canon AS ({CANONICAL_FILINGS_SQL}),
c AS (SELECT AccessionNumber AS accession_number, Ticker AS ticker, Ticker || '_' || AccessionNumber AS stem FROM canon),
x AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM filing_pdfs p WHERE {_NAME.replace('path', 'p.path')} = c.stem || '.pdf') AS has_pdf,
    CAST((SELECT count(DISTINCT regexp_extract(s.path, '([^/]*)/[^/]*$', 1)) FROM statement_files s
          WHERE {_NAME.replace('path', 's.path')} = c.stem || '.csv'
            AND regexp_extract(s.path, '([^/]*)/[^/]*$', 1) IN ('income', 'balance', 'cashflow')) AS INTEGER) AS statement_files,
    EXISTS (SELECT 1 FROM report_files r WHERE r.path LIKE '%/filing-analysis/%'
            AND lower({_NAME.replace('path', 'r.path')}) = lower(c.stem) || '.txt'
            AND regexp_replace({_NAME.replace('path', 'r.path')}, '(?i)\.txt$', '') = c.stem) AS has_filing_report,
    EXISTS (SELECT 1 FROM report_files r WHERE r.path LIKE '%/headline-assessment/%'
            AND regexp_matches({_NAME.replace('path', 'r.path')}, '(?i)\.txt$')
            AND regexp_replace({_NAME.replace('path', 'r.path')}, '(?i)\.txt$', '') = c.stem) AS has_news_report,
    EXISTS (SELECT 1 FROM financial_ratios f WHERE f.accession_number = c.accession_number) AS has_ratio
  FROM c
)
SELECT accession_number, ticker, has_pdf, statement_files, has_filing_report, has_news_report, has_ratio,
       has_pdf AND statement_files = 3 AND has_filing_report AND has_news_report AND has_ratio AS complete
FROM x
"""

_BLANK = r"regexp_replace(coalesce({c}, ''), '^\s+|\s+$', '', 'g') = ''"
VALIDATE_RATIO_TABLE_SQL = f"""
SELECT ticker, accession_number, report_end_date, reason FROM (
  SELECT *, CASE
    WHEN {_BLANK.format(c='ticker')} THEN 'missing_ticker'
    WHEN {_BLANK.format(c='accession_number')} THEN 'missing_accession'
    WHEN report_end_date IS NULL THEN 'missing_report_end_date'
    WHEN created_at IS NULL THEN 'missing_created_at'
    WHEN {' OR '.join(f"coalesce(NOT isfinite({r}), false)" for r in _RATIOS + ['shares_outstanding'])} THEN 'non_finite'
    WHEN data_source IS NULL OR data_source NOT IN ('gcs', 'none') THEN 'bad_data_source'
    WHEN NOT ({' OR '.join(f"coalesce(isfinite({r}), false)" for r in _RATIOS)}) THEN 'all_null'
  END AS reason FROM financial_ratios
) WHERE reason IS NOT NULL
"""

FILTER_RECENT_FILINGS_SQL = f"""
SELECT poll_id, position, ticker, replace(accessionNo, '-', '') AS accession_number, formType AS form_type,
       try_strptime(filedAt, '%Y-%m-%dT%H:%M:%S%z') AS filed_at
FROM ({_HITS})
WHERE try_strptime(filedAt, '%Y-%m-%dT%H:%M:%S%z') BETWEEN TIMESTAMPTZ '2025-06-29 21:00:00+00' AND TIMESTAMPTZ '2025-06-30 21:00:00+00'
  AND formType IN ('10-K', '10-Q')
"""

NORMALIZE_KEYS_SQL = r"""
SELECT regexp_replace(upper(ticker), '[^\x00-\x7F]', '', 'g') AS ticker,
       regexp_replace(replace(accession_number, '-', ''), '[^\x00-\x7F]', '', 'g') AS accession_number, fetched_at
FROM xbrl_docs
"""

_STMT = r"""(CASE WHEN json_type(json_extract(body, '$.{s}')) = 'ARRAY' THEN json_extract(body, '$.{s}[0]')
          ELSE json_extract(body, '$.{s}') END)"""


def _has(section: str) -> str:
    st = _STMT.format(s=section)
    return f"coalesce(json_type({st}) = 'OBJECT' AND json_array_length(json_keys({st})) > 0, false)"


SCAN_XBRL_SQL = f"""
SELECT replace(accession_number, '-', '') AS accession_number, ticker, fetched_at, valid,
       CASE WHEN valid THEN CAST(try_strptime(json_extract_string(body, '$.CoverPage.DocumentPeriodEndDate'), '%Y-%m-%d') AS DATE) END AS period_end,
       CASE WHEN valid THEN {_has('StatementsOfIncome')} ELSE false END AS has_income,
       CASE WHEN valid THEN {_has('BalanceSheets')} ELSE false END AS has_balance,
       CASE WHEN valid THEN {_has('StatementsOfCashFlows')} ELSE false END AS has_cashflow
FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS valid FROM xbrl_docs)
"""

RUN_SUMMARY_SQL = r"""
WITH cand AS (
  SELECT * FROM (
    SELECT Ticker, AccessionNumber,
           row_number() OVER (PARTITION BY AccessionNumber ORDER BY FiledDate DESC NULLS LAST, Ticker ASC NULLS LAST) AS rn
    FROM filing_metadata WHERE FormType IN ('10-K', '10-Q') AND Ticker <> '' AND AccessionNumber <> ''
  ) WHERE rn = 1
), done AS (
  SELECT DISTINCT regexp_extract(regexp_extract(path, '[^/]*$'), '([^_]*)\.csv$', 1) AS acc FROM statement_files WHERE path LIKE '%.csv'
), latest AS (
  SELECT acc, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM (
    SELECT replace(accession_number, '-', '') AS acc, body,
           row_number() OVER (PARTITION BY replace(accession_number, '-', '') ORDER BY fetched_at DESC) AS rn
    FROM xbrl_docs) WHERE rn = 1
), s AS (
  SELECT CASE WHEN AccessionNumber IN (SELECT acc FROM done) THEN 'skipped'
              WHEN regexp_matches(Ticker || AccessionNumber, '[^\x00-\x7F]') THEN 'failed'
              WHEN NOT coalesce((SELECT ok FROM latest WHERE latest.acc = cand.AccessionNumber), false) THEN 'failed'
              ELSE 'processed' END AS status
  FROM cand
)
SELECT 'extract_statements' AS job, count(*) AS checked, count(*) FILTER (WHERE status = 'processed') AS processed,
       count(*) FILTER (WHERE status = 'skipped') AS skipped, count(*) FILTER (WHERE status = 'failed') AS failed,
       CASE WHEN count(*) FILTER (WHERE status = 'failed') > 0 THEN 'completed_with_errors' ELSE 'completed' END AS status
FROM s
"""


FILING_LATENCY_SQL = f"""
WITH canon AS ({CANONICAL_FILINGS_SQL})
SELECT AccessionNumber AS accession_number, Ticker AS ticker, FormType AS form_type, Sector AS sector,
       ReportEndDate AS report_end_date, FiledDate AS filed_date,
       CAST(FiledDate - ReportEndDate AS INTEGER) AS latency_days,
       CASE FormType WHEN '10-K' THEN 90 WHEN '10-Q' THEN 45 END AS deadline_days,
       (FiledDate - ReportEndDate) > CASE FormType WHEN '10-K' THEN 90 WHEN '10-Q' THEN 45 END AS late
FROM canon WHERE FormType IN ('10-K', '10-Q') AND ReportEndDate IS NOT NULL AND FiledDate IS NOT NULL
"""


PRICE_GAP_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT ticker, CAST(timezone('UTC', date) AS DATE) AS day FROM price_data
  WHERE ticker IS NOT NULL AND date IS NOT NULL
), p AS (
  SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS stored_days,
         count(*) FILTER (WHERE dayofweek(day) BETWEEN 1 AND 5) AS stored_weekdays
  FROM d GROUP BY ticker
)
SELECT ticker, first_day, last_day, stored_days,
       (SELECT count(*) FROM generate_series(first_day, last_day, INTERVAL 1 DAY) g(x)
        WHERE dayofweek(x) BETWEEN 1 AND 5) - stored_weekdays AS missing_weekdays,
       CAST(DATE '2026-01-02' - last_day AS INTEGER) AS days_since_last, DATE '2026-01-02' - last_day > 7 AS stale
FROM p
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for the queries whose result SQL states directly."""
    return {
        "asof_price": ASOF_PRICE_SQL,
        "price_trend_ratio": PRICE_TREND_RATIO_SQL,
        "prior_filing": PRIOR_FILING_SQL,
        "dedupe_filing_metadata": DEDUPE_FILING_METADATA_SQL,
        "ticker_universe": TICKER_UNIVERSE_SQL,
        "price_high_water": PRICE_HIGH_WATER_SQL,
        "price_fetch_windows": PRICE_FETCH_WINDOWS_SQL,
        "daily_price_series": DAILY_PRICE_SERIES_SQL,
        "price_restatement_check": PRICE_RESTATEMENT_CHECK_SQL,
        "distinct_price_tickers_by_month": DISTINCT_PRICE_TICKERS_BY_MONTH_SQL,
        "duplicate_accessions": DUPLICATE_ACCESSIONS_SQL,
        "pending_ratios": PENDING_RATIOS_SQL,
        "filter_form_types": FILTER_FORM_TYPES_SQL,
        "normalize_sic": NORMALIZE_SIC_SQL,
        "classify_sic": CLASSIFY_SIC_SQL,
        "drop_empty_ratios": DROP_EMPTY_RATIOS_SQL,
        "latest_filings": LATEST_FILINGS_SQL,
        "news_windows": NEWS_WINDOWS_SQL,
        "validate_documents": VALIDATE_DOCUMENTS_SQL,
        "scan_filing_feed": SCAN_FILING_FEED_SQL,
        "new_filings": NEW_FILINGS_SQL,
        "scan_stored_tables": SCAN_STORED_TABLES_SQL,
        "ratio_history": RATIO_HISTORY_SQL,
        "scan_company_lookups": SCAN_COMPANY_LOOKUPS_SQL,
        "resolve_companies": RESOLVE_COMPANIES_SQL,
        "unseen_tickers": UNSEEN_TICKERS_SQL,
        "normalize_filings": NORMALIZE_FILINGS_SQL,
        "enrich_filings": ENRICH_FILINGS_SQL,
        "ingest_filings": INGEST_FILINGS_SQL,
        "new_filing_manifest": NEW_FILING_MANIFEST_SQL,
        "feed_coverage": FEED_COVERAGE_SQL,
        "company_profiles": COMPANY_PROFILES_SQL,
        "artifact_paths": ARTIFACT_PATHS_SQL,
        "pending_documents": PENDING_DOCUMENTS_SQL,
        "pending_statements": PENDING_STATEMENTS_SQL,
        "validate_filings": VALIDATE_FILINGS_SQL,
        "attach_statement_uris": ATTACH_STATEMENT_URIS_SQL,
        "normalize_prices": NORMALIZE_PRICES_SQL,
        "incremental_prices": INCREMENTAL_PRICES_SQL,
        "load_prices": INCREMENTAL_PRICES_SQL,
        "parse_ratio_responses": PARSE_RATIO_RESPONSES_SQL,
        "scan_artifacts": SCAN_ARTIFACTS_SQL,
        "parse_artifact_paths": PARSE_ARTIFACT_PATHS_SQL,
        "pending_reports": PENDING_REPORTS_SQL,
        "filing_completeness": FILING_COMPLETENESS_SQL,
        "validate_ratio_table": VALIDATE_RATIO_TABLE_SQL,
        "filter_recent_filings": FILTER_RECENT_FILINGS_SQL,
        "normalize_keys": NORMALIZE_KEYS_SQL,
        "scan_xbrl": SCAN_XBRL_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "filing_latency": FILING_LATENCY_SQL,
        "price_gap_report": PRICE_GAP_REPORT_SQL,
    }
