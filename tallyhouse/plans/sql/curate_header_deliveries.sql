SELECT * EXCLUDE (delivered_at, headed) FROM ({{accepted_lines}}) WHERE headed
