SELECT * EXCLUDE (csv_text), strlen(csv_text) AS n_bytes, sha256(csv_text) AS sha256 FROM filing_texts
