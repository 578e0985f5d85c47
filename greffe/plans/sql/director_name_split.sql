SELECT * FROM directors_page_extract SEMI JOIN latest_pages USING (capture_id)
