SELECT CAST(len(string_split(min(value), chr(9))) AS INTEGER) AS columns
FROM listing_lines
WHERE line_no = 1
