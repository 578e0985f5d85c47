-- Names and address parts in composed form and lower case, with single spaces.
SELECT text, trim(regexp_replace(lower(nfc_normalize(text)), '[\s\pZ\x0b\x85]+', ' ', 'g'), ' ') AS folded
FROM (SELECT d.denomination AS text FROM denomination d
    UNION SELECT unnest([zipcode, street, house_number]) FROM address)
