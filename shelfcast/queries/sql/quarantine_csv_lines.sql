-- uses: checked_lines
SELECT upload_id, line_no, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL
