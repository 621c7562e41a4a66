SELECT line_id, string_split(value, chr(9)) AS fields FROM listing_lines
