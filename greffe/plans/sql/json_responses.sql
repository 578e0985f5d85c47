-- Each distinct listing response, with its body as JSON if that is wholly an object.
SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS listing
FROM listing_response
