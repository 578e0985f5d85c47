SELECT kind, path, if(is_safe, n_bytes, NULL) AS n_bytes, if(is_safe, sha256, NULL) AS sha256,
    if(is_safe, NULL, 'not a plain relative path') AS refusal
FROM (
    SELECT *, regexp_full_match(path, '([A-Za-z0-9][A-Za-z0-9._-]*/)*[A-Za-z0-9][A-Za-z0-9._-]*') AS is_safe
    FROM document_archive_write
)
