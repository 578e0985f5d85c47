SELECT unnest(['filings', 'statutes']) AS collector, enterprise_number, 'pending' AS status FROM sector_cohort
