SELECT 'hourly' AS grain, source_file, line_no, outlet_id, datum FROM hourly_lines WHERE period IS NULL
UNION ALL SELECT 'daily', source_file, line_no, outlet_id, datum FROM daily_lines WHERE period IS NULL
UNION ALL SELECT 'weekly', source_file, line_no, outlet_id, datum FROM weekly_lines WHERE period IS NULL
UNION ALL SELECT 'monthly', source_file, line_no, outlet_id, datum FROM monthly_lines WHERE period IS NULL
