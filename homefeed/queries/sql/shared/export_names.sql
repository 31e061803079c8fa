SELECT *, lower(regexp_extract(file_path, '(?:^|/)(Sold|Listing)[^/]*\.csv$', 1)) AS feed
FROM export_files
WHERE feed != ''
